"""Explicit schemas for the source feeds and other inputs. Schema inference is never used."""

from collections.abc import Iterable
from dataclasses import dataclass

SLOT_COUNT = 50
# Most records use at most this many slots. This affects performance only, never results.
BUSY_SLOTS = 4
NULL_TOKEN = "?"


def text_schema(columns: Iterable[str]) -> str:
    """Return a DDL schema that declares all `columns` as strings."""
    return ", ".join(f"{name} string" for name in columns)


def slot_columns(field: str) -> list[str]:
    """Return the numbered column names for `field`, one per slot of a slot record."""
    return [f"{field}{slot}" for slot in range(SLOT_COUNT)]


@dataclass(frozen=True)
class Feed:
    """A feed of delimited text files, each with one header line followed by positional records."""

    name: str
    table: str
    separator: str
    columns: tuple[str, ...]

    @property
    def schema(self) -> str:
        return text_schema(self.columns)

    @property
    def header_word(self) -> str:
        """The expected value of the first field in a header line."""
        return self.columns[0].upper()


# Field names of the four feeds, in file order.
_SESSION_FIELDS = """
    file_id subs_id line_id contrno offering_id servedimsi chargingid datavolumegprsuplink
    datavolumegprsdownlink changetime duration causeforrecclosing recordsequencenumber servedmsisdn
    servedimeisv lac ci ratinggroup timeusage datavolumefbcuplink datavolumefbcdownlink
    file_arriving_date insertion_dt timeoffirstusage sgsnplmnidentifier cell_id serviceidentifier_se
    serviceidentifier_cs ipv6address
""".split()
_SLOT_LEADING_FIELDS = """
    file_id recordtype servedimsi servedimei userlocationinformation lac ci cell_id chargingid
    accesspointnameni duration causeforrecclosing nodeid servedmsisdn subs_id offering_id
""".split()
FIELDS_PER_SLOT = "datavolumeuplink datavolumedownlink ranstarttime ranendtime".split()
_SLOT_TRAILING_FIELDS = "insertion_dt file_arriving_date".split()
_OFFER_FIELDS = """
    ofr_id ofr_desc tariff_profile category customer_type subscription_type package_code main_tp
    line_type ofr_strt_dt ofr_end_dt ofr_status map_group start_ts end_ts start_date end_date
    record_deleted_flag ctl_id file_id process_name process_id update_process_name update_process_id
""".split()
_CELL_FIELDS = """
    cell_site_id technologie bsc cell_name commune wilaya region code longitude altitude
    code_commune site_location sut_lot code_wilaya start_date end_date id update_dttm
""".split()

_SLOT_FIELDS = (
    *_SLOT_LEADING_FIELDS,
    *(f"{field}{slot}" for slot in range(SLOT_COUNT) for field in FIELDS_PER_SLOT),
    *_SLOT_TRAILING_FIELDS,
)

SESSION = Feed("session", "session_usage", "|", tuple(_SESSION_FIELDS))
SLOT = Feed("slot", "slot_usage", "\t", _SLOT_FIELDS)
OFFERS = Feed("offers", "offers", "|", tuple(_OFFER_FIELDS))
CELLS = Feed("cell_sites", "cell_sites", "|", tuple(_CELL_FIELDS))
FEEDS = (SESSION, SLOT, OFFERS, CELLS)

# The usage start time column of each usage feed.
USAGE_TIME = {SESSION.name: "timeoffirstusage", SLOT.name: "ranstarttime0"}

# A redelivered record differs from the original only in these columns.
DELIVERY_COLUMNS = ("file_id", "file_arriving_date", "insertion_dt")
SESSION_CONTENT_COLUMNS = tuple(
    name for name in SESSION.columns if name not in DELIVERY_COLUMNS
)

# Column mapping from the customer export to the party table.
PARTY_COLUMN_BY_EXPORT_COLUMN = {
    "id": "id",
    "first_name": "first_name",
    "last_name": "last_name",
    "city": "city",
    "province": "wilaya",
    "contact_phone": "msisdn",
    "segmentation_category": "segmentation_category",
}
PARTY_COLUMNS = tuple(PARTY_COLUMN_BY_EXPORT_COLUMN.values())
PARTY_VALUE_COLUMNS = PARTY_COLUMNS[1:]

MESSAGE_SCHEMA = "msg_offset bigint, msg_ts timestamp_ntz, payload binary"
