"""The jobs: loaders, presentation tables, reports, analytics, graphs, models."""
