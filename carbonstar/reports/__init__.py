"""User-facing reports: dashboard panels, query forms, batch requests and exports."""
