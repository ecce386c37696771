"""Table-level building blocks composed by the jobs in ``hapflow.plans``."""
