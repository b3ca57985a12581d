"""quotawise: sales-against-target analytics on Apache Spark.

The package turns raw extracts of a sales organisation (agents, a product
catalog, yearly revenue targets, the sales feed and login attempts) into
dashboards, audits and generated sample data, entirely as Spark DataFrame
plans:

* ``sources``    -- table readers with declared schemas, a catalog table store
                    and a partitioned JDBC reader.
* ``functions``  -- Column helpers (name folding, HTML escaping, fixed
                    decimal text, seeded uniform draws).
* ``operators``  -- DataFrame -> DataFrame building blocks: validity periods,
                    range assignment, KPI sums, bands, skew-safe row
                    numbering, constraint checks, generators, credential
                    matching, ingest classification.
* ``plans``      -- the named jobs, each a function of ``(spark, data_dir)``
                    that reads the tables and returns a DataFrame.
* ``streaming``  -- Structured Streaming versions of ingest, dashboard and
                    credential matching that survive stops and restarts.
"""

__all__ = ["schema"]
