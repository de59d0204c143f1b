"""DataFrame -> DataFrame building blocks for the jobs in ``forgelake.plans``."""
