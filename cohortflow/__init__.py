"""Cohort-flow analytics over interval records on Spark.

Cleans yearly custody records into stays and builds the inputs of a
compartment-based policy model: monthly admissions, release hazards with
post-release transitions, and the population in custody.
"""

from cohortflow.config import DEFAULT, ModelConfig

__all__ = ["DEFAULT", "ModelConfig"]
