"""Field definitions for the scrape: keys that identify films, key synonyms and published fields."""

LINK_KEY = "imdb_link"
DIRECTOR_KEYS = ("Director", "Directed by")
SERIES_KEY = "No. of episodes"

# Keys that hold an alternate or foreign title.
ALT_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune-Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)

# Each field's synonyms, highest priority first. The two trailing spaces are part of the scraped keys.
SYNONYMS = {
    "Composer(s)": ("Theme music composer", "Music by"),
    "Country": ("Country of origin",),
    "Director": ("Directed by",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Producer(s)": ("Producer", "Produced by"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies "),
    "Release date": ("Released", "Release Date", "Original release"),
    "Running time": ("Length",),
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
    ),
}

# Columns of the cleaned scrape, mapped to their source fields.
TEXT_FIELDS = {"url": "url", "title": "title", "imdb_link": LINK_KEY}
PARSED_FIELDS = {
    "box_office": "Box office",
    "budget": "Budget",
    "release_date": "Release date",
    "running_time": "Running time",
}
LIST_FIELDS = {
    "languages": "Language",
    "production_companies": "Production company(s)",
    "country": "Country",
    "distributor": "Distributor",
    "producers": "Producer(s)",
    "director": "Director",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "editors": "Editor(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "based_on": "Based on",
}
FILM_FIELDS = TEXT_FIELDS | PARSED_FIELDS | LIST_FIELDS
FILM_COLUMNS = ("imdb_id", *FILM_FIELDS)
