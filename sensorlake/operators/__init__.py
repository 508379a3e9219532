"""DataFrame-to-DataFrame operators over the API tables and lake layers."""
