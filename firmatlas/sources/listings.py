"""Extract file links from the download portal's listing pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.html import extract_hrefs
from firmatlas.functions.text import Text


def extract_file_links(html: Text = "html") -> Column:
    """Extract a page's links in document order, excluding empty links, sort links and ``../``."""
    return F.filter(
        extract_hrefs(html), lambda href: ~href.isin("", "../") & ~href.startswith("?")
    )
