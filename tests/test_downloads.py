"""Tests for listing pages and downloads against the standard library's HTML and URL handling."""

from datetime import timedelta
from urllib.parse import urljoin

import pytest

from firmatlas.plans import downloads, ingest
from firmatlas.sources.files import new_file
from tests import brute_force
from tests.support import (
    FIXED_TIMESTAMP,
    assert_same_rows,
    landed,
    read_parquet_rows,
    write_registry,
    make_zip,
)


def page(
    page_id: int, url: str, hrefs: str | None, days: int = 0, folder: str = "f"
) -> dict:
    return {
        "page_id": page_id,
        "folder": folder,
        "url": url,
        "fetched_at": FIXED_TIMESTAMP + timedelta(days),
        "html": hrefs and "".join(f'<a href="{href}">' for href in hrefs.split()),
    }


@pytest.fixture(scope="module")
def odd_portal(spark, tmp_path_factory) -> str:
    pages = [
        page(
            1,
            "https://latest.example/f/",
            "a.zip a.zip A.zip broken.zip ../ ?C=N",
            days=1,
        ),
        page(2, "https://tied.example/f/index.html?x", "A.zip", days=1),
        page(3, "https://older.example/f/", "a.zip A.zip b.zip"),
        page(4, "https://older.example/g/", "b.zip", folder="g"),
        page(5, "https://older.example/h/", None, folder="h"),
    ]
    files = {
        "f/a.zip": make_zip({}),
        "f/broken.zip": b"",
        "g/b.zip": make_zip({}),
        "i/c.zip": b"?",
    }
    folder = tmp_path_factory.mktemp("portal")
    return write_registry(folder, listing_pages=pages, landed_files=landed(files))


@pytest.fixture(params=["small_dir", "odd_portal", "empty_dir"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def get_listed_and_downloaded_files(source_dir: str) -> tuple[dict, dict]:
    pages = read_parquet_rows(source_dir, "listing_pages")
    listed_urls = {
        (page["folder"], href): urljoin(page["url"], href)
        for page in sorted(
            pages, key=lambda page: (page["fetched_at"], page["page_id"])
        )
        for href in brute_force.extract_file_links(page["html"])
    }
    files = read_parquet_rows(source_dir, "landed_files")
    return listed_urls, {(file["folder"], file["file_name"]): file for file in files}


def test_manifest_lists_every_link_with_its_position(spark, source):
    expected = [
        (page["page_id"], position, href, urljoin(page["url"], href))
        for page in read_parquet_rows(source, "listing_pages")
        for position, href in enumerate(
            brute_force.extract_file_links(page["html"]), start=1
        )
    ]
    assert_same_rows(downloads.link_manifest(spark, source), expected)


def test_download_plan_contains_listed_files_not_yet_downloaded(
    spark, source, tmp_path
):
    listed_urls, downloaded_files = get_listed_and_downloaded_files(source)
    expected = [
        (*key, url) for key, url in listed_urls.items() if key not in downloaded_files
    ]
    assert_same_rows(downloads.download_plan(spark, source, str(tmp_path)), expected)
    assert len(read_parquet_rows(tmp_path, "manifest")) == len(expected)


def test_refetch_plan_contains_corrupt_archives(spark, source):
    listed_urls, downloaded_files = get_listed_and_downloaded_files(source)
    expected = [
        (*key, listed_urls.get(key), len(file["content"]))
        for key, file in downloaded_files.items()
        if file["file_name"].endswith(".zip") and not brute_force.is_archive(file)
    ]
    assert_same_rows(downloads.refetch_plan(spark, source), expected)


def test_release_is_ready_when_all_listed_files_are_downloaded_and_valid(
    spark, odd_portal
):
    expected = [
        ("f", 4, 2, 2, 1, False),
        ("g", 1, 1, 0, 0, True),
        ("i", 0, 1, 0, 1, False),
    ]
    assert_same_rows(downloads.release_readiness(spark, odd_portal), expected)


def test_download_resumes_with_missing_files(spark, tmp_path, caplog):
    portal_dir = tmp_path / "portal"
    landing_dir = tmp_path / "landing"
    portal_dir.mkdir()
    listing = page(
        1, "", "a.zip late.zip ../ ../outside.zip ftp://elsewhere.example/b.zip"
    )
    (portal_dir / "index.html").write_text(listing["html"])
    (portal_dir / "a.zip").write_bytes(make_zip({"EMPRE": "1;first"}))
    (tmp_path / "outside.zip").write_bytes(make_zip({"EMPRE": "0;outside"}))

    def download() -> dict[str, str]:
        url = (portal_dir / "index.html").as_uri()
        status_df = downloads.download_release(
            spark, str(landing_dir), url, "2025-11", connections=2
        )
        return dict(status_df.select("href", "status").collect())

    skipped = {"../outside.zip": "skipped", "ftp://elsewhere.example/b.zip": "skipped"}
    assert download() == skipped | {"a.zip": "fetched", "late.zip": "failed"}
    assert "1 files of 2025-11 could not be fetched" in caplog.text
    (portal_dir / "late.zip").write_bytes(make_zip({"EMPRE": "2;second"}))
    assert download() == skipped | {"late.zip": "fetched"}

    companies_df = ingest.ingest_companies(spark, str(landing_dir)).select(
        "folder", "razao_social"
    )
    assert_same_rows(companies_df, [("2025-11", "first"), ("2025-11", "second")])


def test_interrupted_transfer_leaves_no_partial_file(tmp_path):
    with pytest.raises(ConnectionResetError), new_file(str(tmp_path), "a.zip") as file:
        file.write(b"half")
        raise ConnectionResetError
    assert not list(tmp_path.iterdir())
