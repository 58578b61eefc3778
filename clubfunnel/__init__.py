"""clubfunnel: monthly sales-funnel figures for a chain of fitness clubs, built on Spark.

From warehouse extracts of clubs, members, consultation appointments, attendance,
personal-training agreements, agreement parties and invoices, the package computes per club
and calendar month how many fitness consultations were scheduled and attended, how many
training agreements were sold on the day of a consultation or on another day, and how many
were renewals, separately for standard and pay-per-visit members. It maintains those figures
in a versioned fact table that a monthly load reseeds and restates, with integrity checks, run
logs and a reporting view.

Layout:

* ``sources``   typed reads of the warehouse tables and the versioned table store
* ``functions`` column expressions shared by the operators (text codes, day keys, time)
* ``operators`` DataFrame-to-DataFrame building blocks: periods, staging, measures, fact
  maintenance, data-quality checks, reports and analytics
* ``plans``     the monthly load and the jobs composed from it (deploy, backfill, catch-up)
* ``streaming`` Structured Streaming versions of the incremental parts
* ``jobs``      ready-to-run jobs that take a session and the folder holding the tables
"""

from clubfunnel.config import FunnelConfig, DEFAULT_CONFIG

__all__ = ["FunnelConfig", "DEFAULT_CONFIG"]
