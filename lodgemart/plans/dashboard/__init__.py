"""Dashboard filter options, panels and market reports."""
