"""Data quality checks to run on a source release before relying on its build."""
