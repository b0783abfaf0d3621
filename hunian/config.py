"""Column lists, word lists and thresholds of the listing pipeline.

Every rule that decides which rows survive or how a value is recoded is a
parameter here, with the values the dashboard and the price model were built
on as defaults.  Plans take a :class:`ListingRules` so a team can run the same
jobs for another city or other caps without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 32 listing columns of the landing table, in table order.
LISTING_COLUMNS: tuple[str, ...] = (
    "harga", "alamat", "fasilitas", "carport", "dapur", "daya_listrik", "garasi",
    "hadap", "hook", "id_iklan", "jumlah_lantai", "kamar_mandi",
    "kamar_mandi_pembantu", "kamar_pembantu", "kamar_tidur", "kondisi_perabotan",
    "kondisi_properti", "konsep_dan_gaya_rumah", "lebar_jalan", "luas_bangunan",
    "luas_tanah", "material_bangunan", "material_lantai", "pemandangan",
    "ruang_makan", "ruang_tamu", "sertifikat", "sumber_air", "tahun_di_renovasi",
    "tahun_dibangun", "terjangkau_internet", "tipe_properti",
)

# Columns a crawl line carries outside its specification list.
BASE_COLUMNS: tuple[str, ...] = ("harga", "alamat", "fasilitas")

# The 29 attribute columns filled from specification pairs.
ATTRIBUTE_COLUMNS: tuple[str, ...] = tuple(c for c in LISTING_COLUMNS if c not in BASE_COLUMNS)

# Landing table layout: ingest order, source file and load time, then the listing.
LANDING_COLUMNS: tuple[str, ...] = ("ingest_seq", "batch_id", "loaded_at") + LISTING_COLUMNS

# Raw crawl line layout.
RAW_COLUMNS: tuple[str, ...] = (
    "batch_id", "line_no", "fetched_at", "harga", "alamat", "fasilitas", "spesifikasi",
)

# Header names the crawler repeats inside its files.
RAW_HEADER_COLUMNS: tuple[str, ...] = ("harga", "alamat", "fasilitas", "spesifikasi")

# Dashboard columns in published order; the last one is written with a slash.
DASHBOARD_COLUMNS: tuple[str, ...] = (
    "price", "Kecamatan", "komplek", "Listrik", "Lantai", "KM", "KMP", "KP", "KT",
    "Kondisi", "kondisi_properti", "LB", "LT", "carport_garage",
)
DASHBOARD_PUBLISHED_NAMES: tuple[str, ...] = DASHBOARD_COLUMNS[:-1] + ("carport/Garage",)

# Feature table columns in order.
FEATURE_COLUMNS: tuple[str, ...] = (
    "price", "Kecamatan", "kondisi_perabotan", "luas_bangunan", "luas_tanah", "daya_listrik",
)

# Price unit words (case-sensitive, tested in this order) and their factor to millions.
PRICE_UNITS: tuple[tuple[str, int], ...] = (("Triliun", 1_000_000), ("Miliar", 1_000), ("Juta", 1))

# Amenity words (lower case) that mark a listing inside a gated estate.
ESTATE_WORDS: tuple[str, ...] = ("lapangan", "gym", "jogging", "playground", "one gate system")

# Lower-cased furnishing and condition words, grouped by the label they map to.
UNFURNISHED_WORDS: tuple[str, ...] = ("unfurnished", "butuh renovasi")
FURNISHED_WORDS: tuple[str, ...] = (
    "furnished", "bagus", "bagus sekali", "baru", "sudah renovasi", "semi furnished",
)

# Power-rating texts that mean "other" and carry no number.
POWER_SENTINELS: tuple[str, ...] = ("Lainnya Watt", "lainnya Watt")

# Furnishing labels and their model codes.
FURNISHING_CODES: tuple[tuple[str, int], ...] = (("Unfurnished", 1), ("Furnished", 2))

# Dashboard outlier caps: (column, operator, bound); rows failing any cap or null there are dropped.
DASHBOARD_CAPS: tuple[tuple[str, str, int], ...] = (
    ("Lantai", "<=", 4),
    ("price", "<", 10000),
    ("Listrik", "<", 20000),
    ("KM", "<", 10),
    ("KMP", "<=", 2),
    ("KP", "<=", 2),
    ("KT", "<=", 20),
    ("LB", "<=", 1000),
    ("LT", "<=", 1000),
)


@dataclass(frozen=True)
class ListingRules:
    """Parameters of the cleaning prefix and the two outputs."""

    city: str = " Tangerang"
    property_type: str = "Rumah"
    certificate: str = "SHM - Sertifikat Hak Milik"
    estate_words: tuple[str, ...] = ESTATE_WORDS
    unfurnished_words: tuple[str, ...] = UNFURNISHED_WORDS
    furnished_words: tuple[str, ...] = FURNISHED_WORDS
    power_sentinels: tuple[str, ...] = POWER_SENTINELS
    caps: tuple[tuple[str, str, int], ...] = DASHBOARD_CAPS
    # Feature table keeps price_low < price < price_high.
    price_low: int = 150
    price_high: int = 10000
    # Donors averaged by the feature table's furnishing imputation.
    feature_neighbours: int = 3
    # Text used for a missing room count before it is typed.
    room_defaults: tuple[tuple[str, str], ...] = (
        ("kamar_mandi", "1"), ("kamar_tidur", "1"), ("kamar_mandi_pembantu", "0"), ("kamar_pembantu", "0"),
    )


DEFAULT_RULES = ListingRules()
