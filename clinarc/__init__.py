"""clinarc: Spark-native auditing, cleaning and analysis of outpatient healthcare extracts.

The package turns three raw extracts (patient EHR records, pharmacy claims and lab
results) plus the raw text lines of delimited extract files into audited, cleaned
warehouse tables and the reports built on them.  Every operator is a function from
DataFrames to a DataFrame built from native Spark expressions, so Catalyst can push
filters and projections into the scans and keep the work inside whole-stage codegen.

Layout:

* ``functions``  column expressions (date shapes and repair, CSV field splitting, exact rounding)
* ``operators``  DataFrame -> DataFrame building blocks (audit, cleaning, claims, labs, cohorts)
* ``sources``    readers and writers (tables, delimited extract lines, CSV export, catalog)
* ``plans``      end-to-end jobs over a folder of tables, one function per report
* ``streaming``  Structured Streaming versions of the ingest and alerting jobs
"""

__version__ = "0.1.0"
