"""The jobs: staging, warehouse, reports, analytics and data checks."""
