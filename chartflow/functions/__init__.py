"""Column-level functions: JSON decoding, keys, text, dates and HTML."""

from chartflow.functions.json import (
    is_json_object, item_fields, parse_body, parse_playlist_json, playlist_items, playlist_tracks,
)
from chartflow.functions.text import (
    fold_name, html_escape, popularity_text, primary_artist, short_track_id, width_violation,
)
from chartflow.functions.dates import full_release_date, midnight, release_precision

__all__ = [
    "is_json_object", "item_fields", "parse_body", "parse_playlist_json", "playlist_items",
    "playlist_tracks", "fold_name", "html_escape", "popularity_text", "primary_artist",
    "short_track_id", "width_violation", "full_release_date", "midnight", "release_precision",
]
