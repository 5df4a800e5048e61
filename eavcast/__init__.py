"""eavcast: catalog-driven long-to-wide extraction of questionnaire answers on Spark.

Answers are stored one row per answer (entity-attribute-value).  A form catalog
(form types -> parts -> elements -> inputs) decides the columns of a wide,
analysis-ready extract.  Every operator here takes and returns DataFrames and
runs for all subjects in one Spark plan.
"""

from eavcast.sources.store import Store

__all__ = ["Store"]
