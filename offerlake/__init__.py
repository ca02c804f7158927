"""offerlake: voucher-offer analytics on Spark.

The library turns a history of issued vouchers into a per-country offer model
(the amount issued most often in each recency and order-frequency segment),
profiles that history, and validates, labels and prices customer requests in
bulk or as a stream against the model.

Layout:

* ``functions``  column expressions: text parsing, band schemes, JSON text.
* ``sources``    readers and writers for history, requests and offer documents.
* ``operators``  DataFrame -> DataFrame building blocks (prepare, model, profiles,
  validation, scoring, learning).
* ``plans``      end-to-end jobs over a folder of tables, one function per report.
* ``streaming``  Structured Streaming versions of ingest, scoring and model upkeep.
"""

__version__ = "0.1.0"
