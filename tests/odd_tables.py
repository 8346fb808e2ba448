"""Generate small versions of all eight tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed JSON and CSV.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelmill.schemas import CATALOG_COLUMNS, TABLE_SCHEMAS

NUM_FILMS = 90
NEW_YEAR_EPOCH = 1_735_689_600

MONEY_VALUES = [
    "$12.5 million",
    "$1.5 Billion",
    "$3 millon",
    "$1,234,567",
    ["US$4 million", "(est.)"],
    "$10–12 million",
    "$5[1] million",
    "$2 million or $3 million",
    "$5 million (1990–91)",
    "$1.234",
    "$1.234.567",
    "$1,234 million",
    "$1,234,567 million",
    "$500",
    "£5 million",
    "$5-million",
    "$\xa02. MILLION",
    "$1-\n$2—3 million",
    "$ 750,000",
    "$1,234\xa0million",
    "$1,234  million",
    "",
    [],
    None,
    4000000,
    2.5,
    True,
    {"usd": "$1 million"},
    [7, "$1", None, "million"],
]
DATE_VALUES = [
    "July 14, 1996",
    "1996-07-14",
    "1996/07/14",
    "14 July 1996",
    "1996",
    "July 4, 1996",
    "1995 (festival), July 14, 1996",
    "unreleased",
    "February 30, 1996",
    "2004😀02😀29",
    "1999-13-10",
    "1999-00-10",
    "0000",
    "May 0000",
    "0001",
    "1582-10-10",
    ["March\xa021,\xa02016", "(", "2016-03-21", ")"],
    "1996112125",
    "1996\n07\n14",
    "july 14, 2019",
    2021,
    "",
    [],
    None,
]
DURATION_VALUES = [
    "102 minutes",
    "1 hour 45 minutes",
    "2h",
    ["98 min", "120 min"],
    "90–95 minutes",
    "1 hour and 30 minutes",
    "1.5 hours",
    "unknown",
    "102 Minutes",
    "0 min",
    "1\xa0hr\xa005",
    "９０ min",
    "99999999999999999999 m",
    95,
    "",
    [],
    None,
]
NAME_VALUES = [
    "Ada Vell",
    ["Ada Vell", "Bo Quill[1]", " Ada Vell\xa0", "[2]", ""],
    ["Bo Quill", "Cy Ørn (uncredited)"],
    "ada vell",
    '["Ada Vell"]',
    ["Ada Vell"],
    ['Dee "D" \\ Orr', "李 明", "tab\tname"],
    [],
    "",
    None,
    7,
    [1, "Cy Ørn", None, ["x"]],
    "3",
]
WIKI_FIELD_VALUES = {
    "Box office": MONEY_VALUES,
    "Budget": MONEY_VALUES,
    "budget": MONEY_VALUES,
    "Release date": DATE_VALUES,
    "Release Date": DATE_VALUES,
    "Released": DATE_VALUES,
    "Original release": DATE_VALUES,
    "Running time": DURATION_VALUES,
    "Length": DURATION_VALUES,
} | dict.fromkeys(
    [
        "Language",
        "Production company(s)",
        "Productioncompany ",
        "Productioncompanies ",
        "Productioncompany",
        "Country",
        "Country of origin",
        "Distributor",
        "Distributed by",
        "Producer(s)",
        "Producer",
        "Produced by",
        "Director",
        "Starring",
        "Cinematography",
        "Editor(s)",
        "Edited by",
        "Writer(s)",
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
        "Composer(s)",
        "Theme music composer",
        "Music by",
        "Based on",
        "French",
        "french",
        "Hangul",
        "McCune–Reischauer",
        "imdb_id",
        "alt_titles",
        "record_no",
        "rec",
        "Prod. `code`",
        "",
        "色",
    ],
    NAME_VALUES,
)
TITLE_VALUES = [
    "The Kiln",
    "the kiln (film)",
    " The Kiln (1996 film) ",
    "Thé Kiln",
    "Kiln ٢",
    "(film)",
    "?!",
    "Rook",
    "ROOK.",
    None,
]
MALFORMED_RECORDS = [
    None,
    "",
    "null",
    "7",
    '["timeout"]',
    "{}",
    '{"Director": "x", "imdb_link": "tt00',
    "{'Director': 'x', 'imdb_link': 1}",
    '{"Director": "x", "imdb_link": "tt0000900"} and more',
    '{"Director": "x", "imdb_link": "tt0000901"}, {}',
    '{"Director": "x", "imdb_link": "tt0000902"}]',
    '[{"Director": "x", "imdb_link": "tt0000903"}]',
    '{"Director": "x", "imdb_link": "tt0000904", "imdb_link": "tt0000905", "Director": ["y"], "Budget": "$1 million"}',
    ' {\n"\\u0044irector": null,\r\n"imdb_link": null\n} ',
    '{"Director": "line\nbreak", "imdb_link": "tt0000906"}',
]
CATALOG_VALUES = {
    "adult": ["True", "false", "False ", None, "shifted text"],
    "id": [
        None,
        "NA",
        " 7 ",
        "+8",
        "009",
        "-3",
        "1.0",
        "9223372036854775808",
        "4\n",
        "2011-05-17",
    ],
    "imdb_id": [None, "", "0", "TT0000001", "tt0000002 ", "tt00000031"],
    "budget": [
        None,
        "",
        "N/A",
        " 0 ",
        "5000000",
        "5000001",
        "-1",
        "1e6",
        "12,000",
        "\t5",
    ],
    "revenue": [
        None,
        "n/a",
        "0.0",
        "-0.0",
        ".5",
        "5.",
        "1E3",
        "1e999",
        "Infinity",
        "1.5d",
        "0x10",
        "$4",
    ],
    "runtime": [None, " nan ", "0", "95 min"],
    "release_date": [
        None,
        "null",
        "1964-12-31",
        "1965-01-01",
        " 2001-02-03 ",
        "2023-02-30",
        "2001-2-3",
        "0000-01-01",
        "2001",
    ],
    "popularity": [None, "NaN", "2e-06", "-1", "3,75"],
    "vote_average": [None, "NULL", "7/10"],
    "vote_count": [None, "3.0", "0"],
    "video": ["True", "true", None],
    "tagline": ["", " ", "NA", '"', '""', "# note", "back\\slash\\", "\ufeffmarked"],
    "overview": [
        'Two,\n"quoted"\r\nlines\rmore ',
        "😀" * 9000,
        "\n",
        "\n\nblank lines\n\n",
    ],
    "genres": [
        None,
        "[]",
        "Drama",
        """[{'name': ''}, {'name': "Kids' Fare"}, {'name': 'Drama'}, {'name': "Drama"}]""",
    ],
}
EDGE_CASE_RATING_LINES = [
    "",
    "\r",
    None,
    " ",
    ",,,",
    'NA,"NA","",NA',
    '"1","2","3.5","4"\r',
    "+1,-2,.5,007",
    "1,2,3",
    "1,2,3,4,5",
    "1;2;3;4",
    "userId,movieId,rating,timestamp",
    "1,2.0,3,4",
    "1,2,NaN,4",
    "1,2,1e999,4",
    "1,2,3,9223372036854775808",
    " 1,2,3,4",
    '"1,2",3,4',
    '1,2,3,"4',
    "1,2,3,4\r\r",
    "x,y,z,w",
    "1,2,3.25,-1",
]


def _generate_wiki_record(rng: random.Random, films: int) -> dict:
    film_id = rng.randrange(films)
    edge_case_links = [
        None,
        7,
        "no id",
        [f"tt{film_id:07}"],
        f"TT{film_id:07}",
        f"/tt{film_id:07}9/",
    ]
    record = {
        "url": rng.choice(
            [f"/wiki/{film_id}"] * 8 + [f"/wiki/{film_id + 1}", "", None, 5]
        ),
        "title": rng.choice(TITLE_VALUES),
        "imdb_link": rng.choice([f"/title/tt{film_id:07}/"] * 40 + edge_case_links),
        "Directed by": rng.choice(NAME_VALUES),
        **{
            key: rng.choice(values)
            for key, values in WIKI_FIELD_VALUES.items()
            if rng.random() < 0.45
        },
    }
    if rng.random() < 0.05:
        record["No. of episodes"] = None
    return {key: value for key, value in record.items() if rng.random() < 0.97}


def _entry(rng: random.Random, films: int) -> tuple:
    film_id = rng.randrange(films)
    entry = dict.fromkeys(CATALOG_COLUMNS, "[{'name': 'Drama'}, {'name': 'Noir'}]") | {
        "adult": "False",
        "id": str(film_id if rng.random() < 0.9 else film_id + 1),
        "imdb_id": f"tt{film_id:07}" if rng.random() < 0.85 else None,
        "title": rng.choice(TITLE_VALUES),
        "budget": rng.choice(["0", "40000", "9000000"]),
        "revenue": rng.choice(["0", "70000", "70000.00001"]),
        "runtime": rng.choice(["0.0", "88.0"]),
        "release_date": rng.choice(
            [
                "1950-05-05",
                "1995-01-01",
                "1996-07-14",
                "1997-01-02",
                "2025-01-02",
                "2025-01-02",
            ]
        ),
        "popularity": rng.choice(["1.5", "2", "2.0", "9", "0"]),
        "vote_average": "6.5",
        "vote_count": "12",
        "video": "False",
    }
    entry |= {
        column: rng.choice(values)
        for column, values in CATALOG_VALUES.items()
        if rng.random() < 0.12
    }
    return tuple(entry.values())


def _generate_rating(rng: random.Random) -> tuple:
    user_id = rng.choice([1, rng.randrange(30), rng.randrange(400)])
    film_id = rng.choice([2, rng.randrange(12), rng.randrange(NUM_FILMS + 9)])
    epoch = NEW_YEAR_EPOCH + 1800 * rng.randrange(200) + rng.randrange(2)
    valid_row = (user_id, film_id, rng.choice([0.5, 2.5, 3.0, 4.0, 4.5, 5.0]), epoch)
    edge_cases = (
        [None, -1, 2**63 - 1],
        [None, -(2**63)],
        [None, float("nan"), 0.0, -1.0, 3.25, 10.0],
        [
            None,
            0,
            -1,
            NEW_YEAR_EPOCH * 1000,
            253_402_300_799,
            253_402_300_800,
            -(2**63),
            2**63 - 1,
            NEW_YEAR_EPOCH - 1,
        ],
    )
    return tuple(
        rng.choice(choices) if rng.random() < 0.05 else value
        for value, choices in zip(valid_row, edge_cases)
    )


def _add_arrival_time(rng: random.Random, rating: tuple) -> tuple:
    event_time = (
        rating[3]
        if rating[3] and 0 <= rating[3] - NEW_YEAR_EPOCH < 10**6
        else NEW_YEAR_EPOCH
    )
    delay = rng.choice([-1, 0, 3600, 3601, 86_400, 86_401, 604_800, 604_801, 1_500_000])
    return (
        *rating,
        datetime(1970, 1, 1)
        + timedelta(seconds=event_time + delay, microseconds=rng.choice([0, 999_999])),
    )


def to_csv_text(rows, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def _make_file_rows(
    rng: random.Random, contents: list[str], extension: str
) -> list[tuple]:
    return [
        (
            f"{rng.choice('aBé😀～')}-{i}.{extension}",
            date(2025, 1, rng.randint(1, 4)),
            content,
        )
        for i, content in enumerate(contents)
    ]


def _generate_scrape_files(rng: random.Random) -> list[tuple]:
    record = json.dumps({"Director": "x", "imdb_link": "tt0000800"})
    contents = [
        *(
            json.dumps(
                [_generate_wiki_record(rng, NUM_FILMS + 20) for _ in range(12)],
                indent=rng.choice([None, 2]),
            )
            for _ in range(9)
        ),
        f'[null, 3, {record}, [{record}], {json.dumps(record)}, "\\u007b}}", {{}}, {record}]\n',
        '[{"a": 1, "a": null, "url": "[1]"}]',
        *("", " ", "[]", '"[]"', "null", '{"error": 503}'),
        *(record, f"[{record}", f"[{record}] []", f"[{record}], []", f"[{record}]]"),
    ]
    return _make_file_rows(rng, contents, "json")


def _generate_catalog_files(rng: random.Random) -> list[tuple]:
    def generate_csv_rows() -> list[tuple]:
        return [CATALOG_COLUMNS, *(_entry(rng, NUM_FILMS) for _ in range(25))]

    header = ",".join(CATALOG_COLUMNS)
    contents = [
        to_csv_text(generate_csv_rows()),
        "\ufeff"
        + to_csv_text(
            generate_csv_rows(), quoting=csv.QUOTE_ALL, lineterminator="\n"
        ).rstrip("\n"),
        to_csv_text((*reversed(row), "extra") for row in generate_csv_rows()),
        to_csv_text(row[1:] for row in generate_csv_rows()),
        f'{header}\n\nshort,row\r\n\r\n""\n \n{"," * 20}\n{"," * 21}\nback\\,"slash\\"\n',
        header.replace("imdb_id", "IMDB_id").replace("title,video", 'title ,,"",video')
        + "\n1\n",
        header,
        "",
    ]
    return _make_file_rows(rng, contents, "csv")


def _generate_rating_lines(rng: random.Random) -> list[tuple]:
    header = "userId,movieId,rating,timestamp"
    header_variants = [
        header,
        f"\ufeff{header}\r",
        header,
        "movieId,userId,rating,timestamp",
        f"{header},",
        '"userId",x,x',
        "",
        None,
    ]
    rows = [("headless.csv", 2, "1,2,3,4"), ("header-only.csv", 1, header)]
    for i, header_line in enumerate(header_variants):
        lines = [
            header_line,
            *EDGE_CASE_RATING_LINES,
            *(
                to_csv_text([_generate_rating(rng)], lineterminator="")
                for _ in range(20)
            ),
        ]
        rows += [
            (f"{'aB😀～'[i % 4]}-{i}.csv", line_no, line)
            for line_no, line in enumerate(lines, 1)
        ]
    return rows


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all eight tables as Parquet and return the directory. Omitted tables are written empty."""
    arrow_types = {
        "bigint": pa.int64(),
        "double": pa.float64(),
        "string": pa.string(),
        "date": pa.date32(),
        "timestamp_ntz": pa.timestamp("us"),
    }
    for table_name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            (column, arrow_types[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in tables.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int = 5) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def with_duplicates(rows: list) -> list:
        return rng.sample(rows + rows[: len(rows) // 10], len(rows) + len(rows) // 10)

    def with_row_ids(rows: list[tuple]) -> list[tuple]:
        return rng.sample([(3 * i - 5, *row) for i, row in enumerate(rows)], len(rows))

    wiki_records = [
        json.dumps(
            _generate_wiki_record(rng, NUM_FILMS + 10), ensure_ascii=rng.random() < 0.5
        )
        for _ in range(300)
    ]
    ratings = with_duplicates(
        [_generate_rating(rng) for _ in range(2500)]
        + [(None,) * 4, (None, 500, 3.0, 0), (1, 501, 7.0, 0)]
    )
    updates = [
        (
            datetime(2025, 1, rng.randint(1, 5)),
            *_entry(rng, rng.choice([3, NUM_FILMS + 20])),
        )
        for _ in range(200)
    ]
    updates += [
        (updated_at + timedelta(hours=1), *row) for updated_at, *row in updates[:60]
    ]
    return {
        "wiki_records": with_row_ids(
            [(text,) for text in with_duplicates(wiki_records + MALFORMED_RECORDS)]
        ),
        "film_catalog": with_row_ids(
            with_duplicates([_entry(rng, NUM_FILMS) for _ in range(350)])
        ),
        "ratings": ratings,
        "wiki_files": _generate_scrape_files(rng),
        "catalog_files": _generate_catalog_files(rng),
        "rating_lines": _generate_rating_lines(rng),
        "catalog_updates": with_duplicates(with_row_ids(updates)),
        "rating_feed": [
            _add_arrival_time(rng, rating)
            for rating in with_duplicates(
                [_generate_rating(rng) for _ in range(1500)] + ratings[:100]
            )
        ],
    }


def write_edge_case_tables(output_dir: Path) -> str:
    return write_tables(output_dir, **generate_edge_case_rows())
