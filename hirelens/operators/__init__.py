"""DataFrame -> DataFrame cleaning steps and reports."""
