"""The two cleaning profiles of the patient extract.

Both fill missing birth dates and ZIP codes, drop exact duplicate rows, then recode
gender spellings.  Deduplication runs before recoding and date repair, so records that
only become identical after repair are all kept (the profiles are not idempotent).

* export:    admission dates are converted strictly; anything unparseable becomes null.
             Birth dates are left as stored.
* warehouse: admission dates are standardized with unparseable text kept, and birth
             dates are standardized too (the ``Unknown`` fill stays).

The only shuffle is the deduplication; the rest are per-row expressions fused into the
same whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clinarc.operators import clean


def clean_patients_export(raw: DataFrame) -> DataFrame:
    """Export profile: fill -> deduplicate -> recode gender -> strict admission dates."""
    return (
        raw.transform(clean.fill_constant)
        .transform(clean.drop_duplicate_rows)
        .transform(clean.recode_values)
        .transform(clean.coerce_dates)
    )


def clean_patients_warehouse(raw: DataFrame) -> DataFrame:
    """Warehouse profile: fill -> deduplicate -> recode -> standardize admission and birth dates."""
    return (
        raw.transform(clean.fill_constant)
        .transform(clean.drop_duplicate_rows)
        .transform(clean.recode_values)
        .transform(clean.standardize_dates)
        .transform(clean.standardize_birth_dates)
    )
