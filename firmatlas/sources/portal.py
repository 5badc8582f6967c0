"""Fetch listing pages and the files in a manifest from the download portal."""

import shutil
import sys
from collections.abc import Collection, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from urllib.parse import urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from firmatlas.sources.files import new_file
from firmatlas.sources.schemas import table_schema
from firmatlas.workspace import materialize, qualify_path

# Pickle this module by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEB_SCHEMES = ("http", "https")
TIMEOUT_SECONDS = 120

FETCH_RESULT_SCHEMA = pa.schema(
    [
        ("folder", pa.string()),
        ("href", pa.string()),
        ("url", pa.string()),
        ("status", pa.string()),
        ("packed_bytes", pa.int64()),
        ("reason", pa.string()),
    ]
)


def fetch_listing(spark: SparkSession, url: str, folder: str) -> DataFrame:
    """Fetch the page at ``url`` and return it as one row with the listing_pages schema."""
    with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
        html = response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )
    page = 0, folder, response.url, datetime.now(UTC), html
    return spark.createDataFrame([page], table_schema("listing_pages"))


def fetch_files(
    manifest: DataFrame,
    landing_dir: str,
    max_connections: int,
    schemes: Collection[str] = WEB_SCHEMES,
) -> DataFrame:
    """Stream each file in a manifest to ``landing_dir/folder/href`` and return per-file results.

    ``status`` is fetched, failed or skipped. Links are untrusted input, so they are skipped unless
    they are plain file names and their URL scheme is in ``schemes``.
    """
    fetch_partition = partial(
        _fetch_all, qualify_path(manifest.sparkSession, landing_dir), tuple(schemes)
    )
    links = manifest.select("folder", "href", "url").repartition(max_connections)
    return materialize(
        links.mapInArrow(fetch_partition, from_arrow_schema(FETCH_RESULT_SCHEMA))
    )


def _fetch_all(
    landing_dir: str, schemes: Collection[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            link | _fetch(landing_dir, schemes, **link) for link in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(results, FETCH_RESULT_SCHEMA)


def _fetch(
    landing_dir: str, schemes: Collection[str], folder: str, href: str, url: str
) -> dict:
    if href.startswith(".") or any(char in href for char in "/\\:"):
        return {"status": "skipped", "reason": "not a plain file name"}
    try:
        if urlsplit(url).scheme not in schemes:
            return {"status": "skipped", "reason": "not an accepted kind of address"}
        with (
            urlopen(url, timeout=TIMEOUT_SECONDS) as response,
            new_file(f"{landing_dir}/{folder}", href) as file,
        ):
            shutil.copyfileobj(response, file)
            size = file.tell()
            content_length = response.headers.get("Content-Length")
            if content_length and size != int(content_length):
                raise OSError(f"received {size} of {content_length} bytes")
    except (OSError, HTTPException, ValueError) as error:
        return {"status": "failed", "reason": str(error)}
    return {"status": "fetched", "packed_bytes": size}
