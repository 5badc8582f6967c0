"""Default filters and parameters for the jobs."""

from dataclasses import replace
from datetime import date

from firmatlas.operators.filters import Filters
from firmatlas.sources.schemas import ACTIVE

# As-of date of the stored registry snapshot.
SNAPSHOT_DATE = date(2025, 9, 30)

SEARCH_PAGE_ROWS = 1_000
LIST_ROWS = 5_000
PREVIEW_ROWS = 50

TRADING_COMPANIES = Filters(
    legal_name="comércio",
    states=("SP", "RJ", "MG", "PR", "RS"),
    statuses=(ACTIVE,),
    min_capital=5_000,
)
NAME_PATTERN = Filters(legal_name="D'% ltd_", wildcards=True)
BROAD_SEARCH = Filters(trade_name="a", limit=SEARCH_PAGE_ROWS)

# The campaign's target audience and three subsets of it.
CAMPAIGN = Filters(
    activities=("4410105", "5710105", "4010105", "9810105", "0410105"),
    statuses=(ACTIVE,),
)
SOUTHEAST = replace(CAMPAIGN, states=("SP", "RJ", "MG"))
SMALL_IN_SOUTHEAST = replace(SOUTHEAST, sizes=("01", "03"))
CONTACTABLE_IN_KEY_CITIES = replace(
    CAMPAIGN,
    cities=("0417", "1762", "5860", "3692", "6739", "3148", "8985", "0645"),
    min_capital=5_000,
    with_email=True,
    with_phone=True,
)
