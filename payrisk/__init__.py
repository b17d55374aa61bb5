"""payrisk: payment risk analytics on Spark.

Decodes and validates payment events, quarantines malformed ones, pseudonymises
personal data, scores each payment against weighted risk rules, and maintains
hourly KPIs, a suspicious-activity (SAR) review queue, alerts and reporting
views. The same DataFrame operators serve batch jobs and Structured Streaming.

Layout:
  functions/  column-level building blocks (time, hashing, rules, JSON decoding)
  operators/  DataFrame -> DataFrame operators (quality, scoring, KPIs, SAR, ...)
  sources/    readers and writers for tables, CSV files and broker envelopes
  plans/      whole jobs over a folder of tables, one function per report or job
  streaming/  Structured Streaming ingest and streaming aggregations
"""

__version__ = "0.1.0"
