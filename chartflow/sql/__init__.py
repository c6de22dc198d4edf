"""Specification SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file beside this module is one SELECT over the tables
registered as views by name (``playlist_docs``, ``playlists``,
``track_dim``, ``staged_tracks``). Files may start with
``-- include: <part>`` lines naming shared common table expressions from the
``parts`` folder, which are prepended inside one ``WITH`` clause.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _expand(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    parts, body = [], []
    for line in text.splitlines():
        if line.startswith("-- include:"):
            parts.append(line.split(":", 1)[1].strip())
        else:
            body.append(line)
    if not parts:
        return "\n".join(body).strip()
    ctes = ",\n".join((_HERE / "parts" / f"{p}.sql").read_text(encoding="utf-8").strip() for p in parts)
    rest = "\n".join(body).strip()
    if rest.upper().startswith("WITH "):
        return f"WITH {ctes},\n{rest[5:]}"
    return f"WITH {ctes}\n{rest}"


def statement(name: str) -> str:
    """The specification SQL of one job."""
    return _expand(name)


def statements() -> dict[str, str]:
    """Specification SQL of every job that has one, by job name."""
    return {p.stem: _expand(p.stem) for p in sorted(_HERE.glob("*.sql"))}
