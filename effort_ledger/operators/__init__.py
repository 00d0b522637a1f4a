"""DataFrame-to-DataFrame steps of the imports, the budget application and the reports."""
