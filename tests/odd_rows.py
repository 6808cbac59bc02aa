"""Input tables with edge-case rows.

All data is synthetic, including the deliberately malformed response bodies.
"""

import json
from datetime import date

from tests.builders import (
    at,
    make_named_entries,
    make_listing_page,
    make_raw_movie,
    record,
    make_response,
    make_title_request,
    make_stored_movie,
)

BIG_ID = 2**62 + 1

LISTING_PAGES = [
    make_listing_page(1, 1, 1, [1, None, 20, 20]),
    make_listing_page(1, 1, 1, [1, None, 20, 20]),
    make_listing_page(2, 1, 2, [98]),
    make_listing_page(9, 1, 2, [21, 1, 22, 23, 24, 25, 26, 27, BIG_ID]),
    make_listing_page(3, 1, 3, []),
    make_listing_page(4, 1, 4, [99]),
    make_listing_page(5, 2, 2, [97]),
    make_listing_page(6, 3, 1, [None]),
    make_listing_page(7, 3, 2, [28, 20]),
    make_listing_page(8, 3, 4, [96]),
    make_listing_page(10, 4, 1, [95]),
    make_listing_page(11, 4, 1, None),
    *(make_listing_page(100 + page, 5, page, [1000 + page]) for page in range(1, 503)),
    *(
        make_listing_page(
            700 + page, 6, page, list(range(5000 + 700 * page, 5800 + 700 * page))
        )
        for page in (1, 2, 3)
    ),
]

DETAIL_RESPONSES = [
    make_response(1, 1, title="Held Already"),
    make_response(2, 20, 3, title="Latest", id=77, unknown={"nested": [1]}),
    make_response(2, 20, 3, title="Latest", id=77, unknown={"nested": [1]}),
    make_response(3, 20, 2, title="Earlier", genres=make_named_entries("War")),
    make_response(4, 20, 4, body=json.dumps(record(title="Cut Off"))[:-9]),
    make_response(5, 21, title="Same Second A"),
    make_response(6, 21, title="Same Second B", runtime=0, budget=0, vote_average=11),
    make_response(7, 22, body='{"notice": "withheld"}'),
    make_response(8, 23, body="{ }\n"),
    make_response(9, 23, body="[]"),
    make_response(10, 23, body='[{"title": "In A List"}]'),
    make_response(11, 23, body="null"),
    make_response(12, 23, body=""),
    make_response(13, 23, body=None),
    make_response(14, 23, body="<html>down</html>"),
    make_response(15, 23, body='{"title": "Trailing"} text'),
    make_response(16, 23, body="{'title': 'Single Quotes'}"),
    make_response(17, 24, http_status=404),
    make_response(18, 24, 2, http_status=None, attempt=2),
    make_response(19, 25, http_status=429),
    make_response(20, 25, http_status=503, attempt=2),
    make_response(21, 25, http_status=401),
    make_response(22, 25, http_status=403),
    make_response(23, 26, title="Titled First", genres=make_named_entries("Noir")),
    make_response(24, 26, 2, title="\u00a0\t", genres=make_named_entries("Noir")),
    make_response(
        25,
        28,
        fetched_at=at(5, 23),
        release_date="2025-03-06",
        overview=None,
        vote_count=49,
    ),
    make_response(
        26, BIG_ID, body=json.dumps(record(title='Café "🎬"\n', keywords={}), indent=2)
    ),
    make_response(
        27,
        30,
        genres=[None, *make_named_entries("Drama", None, "Drama")],
        overview="Pilot pilot; signal!",
    ),
    make_response(
        28,
        31,
        genres=make_named_entries("Sport"),
        vote_average=None,
        release_date="2019-02-30",
    ),
]

RAW_MOVIES = [
    make_raw_movie(1, 1),
    make_raw_movie(2, 1),
    make_raw_movie(3, 2, title=" \u3000"),
    make_raw_movie(4, 2, title="Titled Too Late"),
    make_raw_movie(5, None, title="No Id"),
    make_raw_movie(6, None, title=None),
    make_raw_movie(
        7, 3, runtime=0.0, budget=0.0, revenue=0.0, vote_average=10.5, overview=None
    ),
    make_raw_movie(
        8,
        4,
        runtime=-5.0,
        budget=-1.0,
        vote_average=0.0,
        release_date="2025-04-02",
        overview="",
    ),
    make_raw_movie(
        9, 5, release_date="2025-04-01", vote_average=10.0, adult=True, overview=" "
    ),
    make_raw_movie(
        10,
        6,
        release_date="2009",
        genres=None,
        keywords=None,
        adult=None,
        vote_count=50,
    ),
    make_raw_movie(
        11,
        7,
        release_date="2016-04-22 00:00:00",
        keywords={"keywords": None},
        popularity=None,
    ),
    make_raw_movie(
        12,
        8,
        release_date="2019-02-29",
        genres=[None, *make_named_entries("War", None, "War")],
    ),
    make_raw_movie(
        13, 9, release_date="2019-2-3", title="  Padded ", vote_count=None, runtime=None
    ),
    make_raw_movie(
        14, 10, release_date="2019-02-03\n", title="", original_language=None
    ),
    make_raw_movie(15, 11, release_date=None, genres=[]),
    make_raw_movie(16, 11, release_date=None, genres=None),
    make_raw_movie(17, 12, release_date="1500-01-01", runtime=10_001.0),
    make_raw_movie(18, 12, release_date="1500-01-01", runtime=10_001.0, adult=True),
]

STORED_MOVIES = [
    make_stored_movie(1, title="Harbour Lights", load_seq=9),
    make_stored_movie(
        2,
        title="The Velmorrow Signal",
        overview="The pilot hears a signal. Signal lost!",
    ),
    make_stored_movie(
        3,
        title="THE VELMORROW SIGNAL",
        load_seq=2,
        overview="pilot of a signal",
        runtime=90.0,
    ),
    make_stored_movie(
        4,
        overview="",
        genres=[],
        keywords=[],
        release_date=None,
        runtime=None,
        budget=None,
    ),
    make_stored_movie(
        5,
        overview="\u00a0\n",
        genres=[None],
        keywords=[None],
        vote_count=None,
        runtime=120.0,
    ),
    make_stored_movie(
        6, overview="霧灯\u3000砂鐘", title="🎬", original_language=None, popularity=0.0
    ),
    make_stored_movie(
        7,
        overview="café2go naïve_x",
        title="\uffee",
        original_language="",
        revenue=-5.0,
    ),
    make_stored_movie(
        8,
        genres=["War", "War", "war", None],
        keywords=["love", "love", "Love"],
        runtime=150.0,
    ),
    make_stored_movie(
        9, vote_count=1000, vote_average=None, original_language="fr", runtime=10_000.0
    ),
    make_stored_movie(
        40, vote_count=1000, release_date=date(2000, 1, 1), popularity=None, budget=1e8
    ),
    make_stored_movie(
        41,
        vote_count=5000,
        release_date=date(1999, 12, 31),
        popularity=0.001,
        budget=3e8,
    ),
    make_stored_movie(
        42,
        vote_count=0,
        release_date=date(1959, 12, 31),
        runtime=-1.0,
        vote_average=0.0,
    ),
    make_stored_movie(
        43,
        title="Éclair ",
        keywords=["déjà vu", "slow-burn", "3d", "one_take", "a", "霧灯"],
    ),
    make_stored_movie(
        44, title="Harbour Lights", load_seq=9, original_language="EN", revenue=None
    ),
    make_stored_movie(
        BIG_ID,
        overview="signal " * 3000 + "pilot crosses",
        popularity=1e3,
        vote_average=9.9,
    ),
]

TITLE_REQUESTS = [
    make_title_request(1, "the velmorrow SIGNAL"),
    make_title_request(1, "the velmorrow SIGNAL"),
    make_title_request(2, "The Velmorrow Signal", top_n=2, model_name="linear_svm"),
    make_title_request(3, "Movie 4", top_n=3, model_name="random_forest"),
    make_title_request(4, "éclair ", top_n=2**31 - 1),
    make_title_request(5, "Éclair"),
    make_title_request(6, None, model_name="random_forest"),
    make_title_request(7, "", top_n=1),
    make_title_request(8, "Harbour Lights", top_n=0, model_name="logistic_regression"),
    make_title_request(9, "Harbour Lights", top_n=-1, model_name="random_forest_tuned"),
    make_title_request(10, "Harbour Lights", model_name="Random Forest"),
]

TABLES = {
    "listing_pages": LISTING_PAGES,
    "detail_responses": DETAIL_RESPONSES,
    "raw_movies": RAW_MOVIES,
    "stored_movies": STORED_MOVIES,
    "title_requests": TITLE_REQUESTS,
    "stop_words": [{"word": word} for word in ("the", "of", "a")],
}
