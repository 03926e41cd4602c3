"""Reading the respondent tables and writing reports."""
