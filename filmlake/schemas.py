"""Input layouts, catalogue table names and their keys, kept as data."""

from __future__ import annotations

# Column order of each text dump, as its lines carry the fields.
DUMP_COLUMNS: dict[str, list[str]] = {
    "title_basics": ["tconst", "title_type", "primary_title", "original_title", "is_adult",
                     "start_year", "end_year", "runtime_minutes", "genres"],
    "title_akas": ["title_id", "ordering", "title", "region", "language", "types", "attributes",
                   "is_original_title"],
    "name_basics": ["nconst", "primary_name", "birth_year", "death_year", "primary_profession",
                    "known_for_titles"],
    "title_episode": ["tconst", "parent_tconst", "season_number", "episode_number"],
    "title_ratings": ["tconst", "average_rating", "num_votes"],
    "title_principals": ["tconst", "ordering", "nconst", "category", "job", "characters"],
    "title_crew": ["tconst", "directors", "writers"],
}

# The label the first column carries on a dump's header line, which arrives as an ordinary row.
DUMP_HEADER_LABELS: dict[str, str] = {
    "title_basics": "tconst",
    "title_akas": "titleId",
    "name_basics": "nconst",
    "title_episode": "tconst",
    "title_ratings": "tconst",
    "title_principals": "tconst",
    "title_crew": "tconst",
}

# Side inputs that are not dumps: they carry real nulls and need no decoding.
SIDE_INPUTS = ["lookup_responses", "award_records", "title_locations", "title_finance",
               "title_companies"]

# Fields of the crawled award file.
AWARD_CSV_COLUMNS = ["nconst", "award_name", "category", "is_winner"]

# The ten catalogue tables, in build order.
CATALOG_TABLES = ["titles", "title_genres", "alt_titles", "people", "person_professions",
                  "person_known_for", "principals", "directors", "writers", "person_awards"]

# Catalogue tables whose rows may name people that don't exist, unless they are set aside.
TABLES_WITH_UNKNOWN_PEOPLE = ["principals", "person_awards"]

# Primary keys of the catalogue tables; principals and person_awards have none.
CATALOG_KEYS: dict[str, list[str]] = {
    "titles": ["tconst"],
    "title_genres": ["tconst", "genre"],
    "alt_titles": ["title_id", "ordering"],
    "people": ["nconst"],
    "person_professions": ["nconst", "profession"],
    "person_known_for": ["nconst", "title_id"],
    "directors": ["tconst", "director"],
    "writers": ["tconst", "writer"],
}

# References from child tables to the two parent keys: (child, column, parent, parent column).
CATALOG_REFERENCES: list[tuple[str, str, str, str]] = [
    ("title_genres", "tconst", "titles", "tconst"),
    ("person_known_for", "title_id", "titles", "tconst"),
    ("principals", "tconst", "titles", "tconst"),
    ("directors", "tconst", "titles", "tconst"),
    ("writers", "tconst", "titles", "tconst"),
    ("person_professions", "nconst", "people", "nconst"),
    ("person_known_for", "nconst", "people", "nconst"),
    ("principals", "nconst", "people", "nconst"),
    ("directors", "director", "people", "nconst"),
    ("writers", "writer", "people", "nconst"),
    ("person_awards", "nconst", "people", "nconst"),
]

# What deleting a parent does to each child: cascade removes the child rows, refuse blocks the delete.
ON_DELETE: dict[str, dict[str, tuple[str, str]]] = {
    "titles": {
        "title_genres": ("tconst", "cascade"),
        "person_known_for": ("title_id", "cascade"),
        "principals": ("tconst", "cascade"),
        "directors": ("tconst", "refuse"),
        "writers": ("tconst", "refuse"),
    },
    "people": {
        "person_professions": ("nconst", "refuse"),
        "person_known_for": ("nconst", "cascade"),
        "principals": ("nconst", "cascade"),
        "directors": ("director", "refuse"),
        "writers": ("writer", "refuse"),
        "person_awards": ("nconst", "refuse"),
    },
}
