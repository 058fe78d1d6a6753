"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from clinarc.session import build_session


def _data_dir() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 table folders")
    return value


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]",
        app_name="clinarc-tests",
        shuffle_partitions=4,
        checkpoint_dir=tempfile.mkdtemp(prefix="clinarc-test-ckpt-"),
        extra={"spark.sql.session.timeZone": "UTC", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(_data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return os.path.join(_data_dir(), "odd")


@pytest.fixture(scope="session")
def mid_root() -> str:
    return os.path.join(_data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def empty_root() -> str:
    """A folder of the four tables with their schemas and no rows."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    money = pa.decimal128(12, 2)
    schemas = {
        "patient_records": [(c, pa.string()) for c in ("PatientID", "DateOfBirth", "Gender", "ZipCode", "PrimaryCondition", "AdmissionDate")],
        "pharmacy_claims": [
            ("ClaimID", pa.string()), ("PatientID", pa.string()), ("Medication", pa.string()), ("Dosage", pa.string()),
            ("FillDate", pa.date32()), ("Payer", pa.string()), ("ClinicID", pa.string()), ("ChargeAmount", money),
            ("PaidAmount", money), ("SubmittedAt", pa.timestamp("us")),
        ],
        "lab_results": [
            ("PatientID", pa.string()), ("LabTestID", pa.string()), ("CollectionDate", pa.date32()), ("TestName", pa.string()),
            ("TestResultValue", money), ("Units", pa.string()), ("ReferenceRangeLow", money), ("ReferenceRangeHigh", money),
            ("AbnormalFlag", pa.string()), ("ResultedAt", pa.timestamp("us")),
        ],
        "extract_lines": [("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())],
    }
    root = tempfile.mkdtemp(prefix="clinarc-empty-")
    for name, fields in schemas.items():
        schema = pa.schema(fields)
        pq.write_table(schema.empty_table(), os.path.join(root, f"{name}.parquet"))
    return root


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="clinarc-test-")
