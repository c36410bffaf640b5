"""Parameters and fixed lookup data shared by the listing jobs."""

from __future__ import annotations

from datetime import datetime, timezone

# Listings seen within this many days count as live.
ACTIVE_WINDOW_DAYS = 7
# Accepted asking prices, in US dollars, inclusive.
PRICE_MIN = 500
PRICE_MAX = 500_000
# Earliest model year accepted while cleansing items and when building silver.
CLEANSE_MIN_YEAR = 1990
SILVER_MIN_YEAR = 1995
# Largest odometer reading kept while cleansing, and when read from a page title.
MILEAGE_MAX_KM = 1_000_000
PAGE_KM_MAX = 500_000
# Mileage above this for every year of a vehicle's age is implausible.
KM_A_YEAR_MAX = 60_000
# Smallest group reported by the market tables.
MIN_GROUP_LISTINGS = 2
# A price more than this fraction above or below the market is flagged.
PRICING_BAND = 0.10
# Sellers with at least this many live listings on a site are dealers.
DEALER_MIN_LISTINGS = 5
# Adverts scraped from a site within this many days are not fetched again.
REVISIT_DAYS = 2
# Bronze freshness limits, in hours.
FRESHNESS_WARN_HOURS = 30
FRESHNESS_ERROR_HOURS = 48
# Local zone of the market reports.
REPORT_TZ = "America/Panama"

# Brand aliases used while cleansing scraped items, in the order they are
# tried: (lower-case spelling, canonical brand).
CLEANSE_BRAND_ALIASES = [
    ("toyota", "Toyota"), ("hyundai", "Hyundai"), ("kia", "Kia"),
    ("honda", "Honda"), ("nissan", "Nissan"), ("mitsubishi", "Mitsubishi"),
    ("ford", "Ford"), ("chevrolet", "Chevrolet"), ("chevy", "Chevrolet"),
    ("mazda", "Mazda"), ("volkswagen", "Volkswagen"), ("vw", "Volkswagen"),
    ("bmw", "BMW"), ("mercedes", "Mercedes-Benz"), ("mercedes-benz", "Mercedes-Benz"),
    ("audi", "Audi"), ("jeep", "Jeep"), ("ram", "Ram"), ("dodge", "Dodge"),
    ("subaru", "Subaru"), ("suzuki", "Suzuki"), ("isuzu", "Isuzu"),
    ("lexus", "Lexus"), ("land rover", "Land Rover"), ("volvo", "Volvo"),
    ("byd", "BYD"), ("chery", "Chery"), ("jac", "JAC"),
]

# Foreign (Venezuelan) cities that leak into the marketplace, lower case,
# accented names also listed without accents.  Listings there are dropped.
EXCLUDED_CITIES = [
    "caracas", "maracaibo", "valencia", "barquisimeto", "maracay",
    "barcelona", "maturín", "maturin", "san cristóbal", "san cristobal",
    "mérida", "merida", "cabimas", "ciudad bolívar", "ciudad bolivar",
    "punto fijo", "los teques", "guarenas", "guatire", "cumaná", "cumana",
    "puerto la cruz", "puerto ordaz", "san tomé", "san tome",
    "acarigua", "porlamar", "la victoria", "cagua", "turmero",
    "calabozo", "el tigre", "zaraza", "tucupita", "carabobo",
]

# Page layout of each crawled site.
SITE_LAYOUTS = {
    "mercadoauto": "marketplace",
    "autolote": "card_led",
    "ruedaspot": "card_spec",
    "motorfila": "spec_sheet",
}


def utc(year: int, month: int, day: int, hour: int = 0) -> datetime:
    """A UTC instant, for `as_of` arguments."""
    return datetime(year, month, day, hour, tzinfo=timezone.utc)
