"""Extract file links from the portal's listing pages and download the missing files."""

import logging
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.urls import resolve_url
from firmatlas.sizing import ensure_parallelism
from firmatlas.sources.archives import (
    read_archive_directories,
    has_zip_extension,
    read_landed,
)
from firmatlas.sources.exports import write_table
from firmatlas.sources.listings import extract_file_links
from firmatlas.sources.portal import WEB_SCHEMES, fetch_files, fetch_listing
from firmatlas.sources.registry import Registry, table_path
from firmatlas.workspace import exists, resolve_output_folder

FILE_KEY = ["href", "folder"]

log = logging.getLogger(__name__)


def link_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each listing page's file links with their position and absolute URL."""
    pages = _read_listing_pages(spark, source_dir)
    links = pages.select(
        "page_id", "url", F.posexplode(extract_file_links()).alias("index", "href")
    )
    return links.select(
        "page_id",
        (F.col("index") + 1).alias("position"),
        "href",
        resolve_url("url", "href").alias("url"),
    )


def download_plan(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write a manifest of the listed files that have not landed in their folder yet.

    An interrupted download resumes from this manifest. Landed files are matched by name only;
    use ``refetch_plan`` to find corrupt ones.
    """
    links = _get_latest_links(_read_listing_pages(spark, source_dir))
    pending = _resolve_download_urls(
        _find_pending_downloads(links, read_landed(spark, source_dir))
    )
    output_dir = resolve_output_folder(spark, "downloads", target_dir)
    return write_table(pending, table_path(output_dir, "manifest"))


def download_release(
    spark: SparkSession, source_dir: str, url: str, release: str, connections: int = 8
) -> DataFrame:
    """Download the files linked from the listing page at ``url`` into ``source_dir/release``.

    Existing files are skipped and each file is written atomically, so an interrupted download is
    safe to rerun. A failed file does not block the others.
    """
    links = _get_latest_links(fetch_listing(spark, url, release))
    if exists(spark, source_dir):
        links = _find_pending_downloads(links, read_landed(spark, source_dir))
    allowed_schemes = {*WEB_SCHEMES, urlsplit(url).scheme}
    results = fetch_files(
        _resolve_download_urls(links), source_dir, connections, allowed_schemes
    )
    if failed_count := results.filter(F.col("status") == "failed").count():
        log.warning(
            "%d files of %s could not be fetched; run the download again",
            failed_count,
            release,
        )
    return results


def refetch_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the corrupt landed archives with the URL to re-download each from.

    The URL is null if no listing page for the archive's folder links to it.
    """
    corrupt = _validate_landed_files(read_landed(spark, source_dir)).filter("is_broken")
    links = _get_latest_links(_read_listing_pages(spark, source_dir))
    return _resolve_download_urls(corrupt.join(links, FILE_KEY, "left"), "packed_bytes")


def release_readiness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each release is ready to load, with no missing or corrupt files."""
    links = _get_latest_links(_read_listing_pages(spark, source_dir))
    files = links.join(
        _validate_landed_files(read_landed(spark, source_dir)), FILE_KEY, "full"
    )
    releases = files.groupBy("folder").agg(
        F.count("page_url").alias("offered"),
        F.count("is_broken").alias("landed"),
        F.count_if(F.isnull("is_broken")).alias("missing"),
        F.count_if("is_broken").alias("unreadable"),
    )
    is_complete = (F.col("missing") == 0) & (F.col("unreadable") == 0)
    return releases.withColumn("ready", (F.col("offered") > 0) & is_complete)


def _read_listing_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return ensure_parallelism(Registry(spark, source_dir).table("listing_pages"))


def _get_latest_links(pages: DataFrame) -> DataFrame:
    """Deduplicate links per folder, keeping the URL of the latest page that lists each one."""
    page = F.struct("fetched_at", "page_id", "url").alias("page")
    links = pages.select("folder", page, F.explode(extract_file_links()).alias("href"))
    return links.groupBy(FILE_KEY).agg(F.max("page")["url"].alias("page_url"))


def _find_pending_downloads(links: DataFrame, landed: DataFrame) -> DataFrame:
    landed_keys = landed.select("folder", F.col("file_name").alias("href")).distinct()
    return links.join(landed_keys, FILE_KEY, "left_anti")


def _resolve_download_urls(links: DataFrame, *extra_cols: str) -> DataFrame:
    return links.select(
        "folder", "href", resolve_url("page_url", "href").alias("url"), *extra_cols
    )


def _validate_landed_files(landed: DataFrame) -> DataFrame:
    return read_archive_directories(landed).select(
        "folder",
        F.col("file_name").alias("href"),
        "packed_bytes",
        (has_zip_extension() & F.isnull("entries")).alias("is_broken"),
    )
