"""Data quality checks and audits that identify issues in the inputs and stored tables and measure their impact."""
