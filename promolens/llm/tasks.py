"""Helpers for running NumPy code over size-limited Arrow batches on the executors."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.llm.arrays import run_offsets
from promolens.session import PLAN_SETTINGS, apply_defaults, scratch_folder
from promolens.sources.files import Folder

type Batches = Iterable[pa.RecordBatch]

# Document lengths vary by a factor of thousands, so a row limit alone does not bound the batch size.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
_PACKAGE_DIR = Path(__file__).parents[1]
_PACKAGE_UPLOAD_LOCK = threading.Lock()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Limit the Arrow batch size and ship this package to the executors, unless ``--py-files`` already has."""
    archive_name = f"{_PACKAGE_DIR.name}.zip"
    with _PACKAGE_UPLOAD_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            path.endswith(f"/{archive_name}") for path in spark.sparkContext.listFiles
        ):
            folder = Folder(spark, scratch_folder(spark, "code"))
            folder.create_file(archive_name, _zip_package())
            spark.sparkContext.addPyFile(folder.path(archive_name))
    return apply_defaults(spark, PLAN_SETTINGS | _BATCH_SETTINGS)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def map_batches(
    rows: DataFrame, map_fn: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the session and apply ``map_fn`` with ``mapInArrow``, skipping empty batches."""
    prepare_session(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: map_fn(batch for batch in batches if len(batch)), schema
    )


def sanitize_text(column: str) -> Column:
    """Cast ``column`` to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def get_column_type(rows: DataFrame, column: str) -> str:
    """Return the type of ``column`` as a string for use in a DDL schema."""
    return rows.schema[column].dataType.simpleString()


def split_batches(
    batches: Batches, column: str, target_bytes: int, rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into at most ``rows`` rows and about ``target_bytes`` of ``column``."""
    for batch in batches:
        row_bytes = np.maximum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(),
            -(-target_bytes // rows),
        )
        for start, stop in pairwise(
            run_offsets(np.cumsum(row_bytes, dtype=np.int64) // target_bytes)
        ):
            yield batch[start:stop]


def rebatch_by_key(
    batches: Batches, key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so that no group spans batches. Yield each batch with its group offsets.

    The caller must ensure that group sizes are bounded and that keys are not null.
    """
    pending = []
    for batch in batches:
        keys = batch[key]
        starts = np.flatnonzero(pc.not_equal(keys[1:], keys[:-1])) + 1
        if pending and pending[-1][key][-1] != keys[0]:
            starts = np.concatenate([[0], starts])
        if len(starts):
            num_pending_rows = sum(map(len, pending))
            yield pa.concat_batches([*pending, batch[: starts[-1]]]), np.concatenate(
                [[0], num_pending_rows + starts]
            )
            pending = [batch[starts[-1] :]]
        else:
            pending.append(batch)
    if pending:
        last_batch = pa.concat_batches(pending)
        yield last_batch, np.array([0, len(last_batch)])
