"""Order dispatch and delivery tracking on Spark.

The library selects orders that are ready for the courier from versioned
(SCD type 2) fulfilment tables, nests their item lines and encodes them as
XML requests, applies the courier's answers and acknowledgements as
repeatable updates of delivery history, lists shipments still to track and
decodes the courier's XML status documents.  Every job is a composition of
DataFrame operations; parameters such as the as-of instant are explicit.
"""

from courierlake.settings import Settings

__all__ = ["Settings"]
