"""Small market dataset of edge-case rows. All names and review comments are synthetic.

The data is skewed: up to about a third of the listing, calendar and review rows share one listing
ID. Any optional value may be missing, and some rows are exact duplicates.
"""

import random

from lodgemart.schemas import REVIEW_ASPECTS
from tests.support import march

HOT_KEY_ID = 2**53 + 1
IDS = list(range(1, 70))

NEIGHBOURHOOD_NAMES = [
    "lac-d'URVA (nord)",
    " Lac-D'Urva (Nord)\xa0",
    "éprilles",
    "\tVELQA 2b",
]
NEIGHBOURHOOD_NAMES += ["Orve", "Isk", " "]
REGIONS = ["Riviera", "RIVIERA", "Jura", "Plateau"]
ROOM_TYPES = [
    "Entire home/apt",
    " ENTIRE HOME/APT",
    "Private room",
    "private room\t",
    "Hotel room",
]
LISTING_NAMES = [
    "Lake view",
    "Lake view 2",
    "LAKE VIEW",
    "Lake views",
    'Loft, "calm"\r\n🏔',
    "Loft 🏔",
    "",
]
DIRTY_PRICES = ["nan", "12d", "$", "-$5.50", " $85.00 ", "1e2", "1e999"]
DIRTY_PRICES += ["0", "$2,000.00", "$9,999.99"]
DIRTY_DATES = [
    "2024-02-30",
    "17/04/2023",
    " 2024-01-05",
    "2024-1-5",
    "2024-01-05\n",
    "0000-01-01",
]
SCORE_CATEGORIES = ["rating", *REVIEW_ASPECTS]
FLAGS = ["t", "t", "t", "f", "f", "f", "T", "yes", " f"]
COMMENTS = [
    "Great<br/>stay &amp; view",
    "&lt;b&gt;Très SALE &eacute;t&#xE9;",
    "great great, but dirty &amp;amp; loud<BR>",
    "<br />",
    " \xa0&nbsp;",
    "unknown words only",
    "fine " * 512 + "dirty " * 600,
    "a < b, fine 🏔<br\n/>" + "é" * 300,
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return the rows of each input table, keyed by table name."""
    rng = random.Random(7)
    choice = rng.choice

    def make_listing_id() -> int:
        return HOT_KEY_ID if rng.random() < 1 / 3 else choice(IDS)

    def make_date() -> str:
        valid_date = (
            f"{choice([2023, 2024])}-{choice([1, 2, 4, 12]):02}-{rng.randint(1, 28):02}"
        )
        return choice(DIRTY_DATES) if rng.random() < 0.15 else valid_date

    def make_price() -> str:
        return (
            choice(DIRTY_PRICES)
            if rng.random() < 0.2
            else f"${rng.randint(60, 900) / 4:,.2f}"
        )

    def make_base_listing() -> dict:
        return {
            "id": make_listing_id(),
            "name": choice(LISTING_NAMES),
            "host_id": choice([1, 1, 1, *range(2, 20)]),
            "host_name": choice(["Ana", "ana", "Zoé", *"BCDEFGHIJKLMNOPQ"]),
            "host_since": make_date(),
            "latitude": choice(
                [46.0, 47.000004, 47.1, *[46.5 + rng.random() / 150] * 12]
            ),
            "longitude": choice([5.99, 7.5, *[6.5 + rng.random() / 150] * 12]),
            "room_type": choice(ROOM_TYPES),
            "beds": choice([0.0, 1.0, 3.0]),
            "minimum_nights": choice([-1, 0, 1, 2, 30]),
            "number_of_reviews": choice([0, 1, 4, 9, 12, 400]),
            "last_review": make_date(),
            "availability_365": rng.randint(0, 365),
        }

    def make_detailed_listing() -> dict:
        return make_base_listing() | {
            "hosts_time_as_host_years": choice([0.0, 3.0, 11.0]),
            "hosts_time_as_host_months": choice([0.0, 6.0, 7.0]),
            "host_is_superhost": choice(FLAGS),
            "neighbourhood_cleansed": choice(
                [*NEIGHBOURHOOD_NAMES * 4, f"Hamlet {rng.randint(1, 9)}"]
            ),
            "neighbourhood_group_cleansed": choice(REGIONS),
            "property_type": choice(["Chalet", "chalet ", "Flat"]),
            "accommodates": rng.randint(1, 6),
            "bathrooms_text": choice(["1 Bath", ""]),
            "bedrooms": choice([0.0, 1.0, 3.0]),
            "price": make_price(),
            "calendar_last_scraped": make_date(),
            "first_review": make_date(),
            **{
                f"review_scores_{aspect}": rng.randint(24, 40) / 8
                for aspect in SCORE_CATEGORIES
            },
        }

    def make_summary_listing() -> dict:
        return make_base_listing() | {
            "neighbourhood": choice(NEIGHBOURHOOD_NAMES),
            "neighbourhood_group": choice(REGIONS),
            "price": choice([-5.0, 5000.0, *[rng.randint(60, 900) / 4] * 10]),
        }

    def make_calendar_row() -> dict:
        return {
            "listing_id": choice([make_listing_id(), make_listing_id(), 999]),
            "date": make_date(),
            "available": choice(FLAGS),
            "price": make_price(),
            "adjusted_price": make_price(),
            "minimum_nights": choice([-1, 1, 1, 2, 7]),
            "maximum_nights": choice([30, 2**31 - 1]),
        }

    def make_review() -> dict:
        return {
            "id": choice([2**60, rng.randint(1, 250), rng.randint(1, 250)]),
            "listing_id": choice(
                [make_listing_id(), make_listing_id(), make_listing_id(), 999]
            ),
            "date": make_date(),
            "reviewer_id": rng.randint(1, 50),
            "comments": choice(COMMENTS),
        }

    def make_table(count: int, row_factory, *required_columns: str) -> list[dict]:
        def should_populate(name: str) -> bool:
            return name in required_columns or rng.random() > 0.08

        rows = [
            {
                name: value
                for name, value in row_factory().items()
                if should_populate(name)
            }
            | {"ingested_at": march(choice([1, 1, 8, 15]), choice([6, 23]))}
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 10)

    sentiment_weights = {
        "great": (-90, -40, 0, 60, 60),
        "dirty": (80, 80, 0, -50, -90),
        "sale": (99, 0, 0, 0, 0),
        "fine": (0, 1, 0, 1, 0),
        "été": (0, 0, 0, 0, 99),
    }
    return {
        "listings_detailed": make_table(150, make_detailed_listing, "id"),
        "listings_summary": make_table(80, make_summary_listing, "id"),
        "calendar": make_table(600, make_calendar_row, "listing_id"),
        "reviews_detailed": make_table(300, make_review, "id"),
        "reviews_summary": make_table(50, make_review),
        "neighbourhoods": [
            {"neighbourhood": name, "neighbourhood_group": region}
            for name, region in [
                (NEIGHBOURHOOD_NAMES[0], "riviera"),
                (NEIGHBOURHOOD_NAMES[1], "Riviera "),
                ("Éprilles", "Jura"),
                ("Éprilles", "Plateau"),
                ("Orve", None),
                ("Orve", "Jura"),
                ("Nowhere", "Jura"),
                ("", ""),
                (None, "Jura"),
            ]
        ],
        "neighbourhoods_geo": [
            {"properties": properties, "geometry": '{"type": "Polygon"}'}
            for properties in [
                '{"neighbourhood": "\\u00e9PRILLES "}',
                '{"neighbourhood": "Orve"}',
                '{"neighbourhood": "Orve"}',
                '{"neighbourhood": "Nowhere"}',
                '{"neighbourhood": null}',
                '{"neighbourhood": "Isk"',
                "{}",
            ]
        ],
        "review_labels": [
            {
                "review_id": review_id,
                "stars": choice([1, 2, 4, 5, 5]),
                "holdout": review_id % 4 == 0,
            }
            for review_id in range(1, 300, 2)
        ],
        "sentiment_weights": [
            {
                "token": token,
                **{f"weight_{star}": weight for star, weight in enumerate(row, 1)},
            }
            for token, row in sentiment_weights.items()
        ],
        "dashboard_filters": [
            {"filter_id": filter_id, **selection}
            for filter_id, selection in enumerate(FILTER_SELECTIONS)
        ],
    }


FILTER_SELECTIONS = [
    {},
    {"regions": [], "room_types": [], "host_type": "All"},
    {"regions": [*REGIONS, "Elsewhere"], "property_types": ["chalet", "flat"]},
    {"regions": ["Jura", "Jura", None], "host_type": "Non-superhosts only"},
    {"regions": ["Riviera", "Plateau"], "neighbourhoods": ["Orve", "Éprilles", ""]},
    {"room_types": ["private room"], "price_lo": 50.0, "price_hi": 150.0},
    {"property_types": ["chalet"], "host_type": "Superhosts only", "rating_lo": 4.0},
    {"accommodates_lo": 2, "accommodates_hi": 3, "rating_hi": 4.5},
    {"regions": ["Elsewhere"], "neighbourhoods": ["Orve"]},
    {"regions": [None], "neighbourhoods": ["Orve"], "room_types": [None, None]},
    {"price_lo": -1.0, "price_hi": 64.0},
    {"host_type": "Superhosts only"},
]
