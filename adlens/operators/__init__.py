"""DataFrame-to-DataFrame operators: ingest, regional and media reports,
device tags, approximate statistics, identity linking and models."""
