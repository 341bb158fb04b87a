"""Helpers for building small raw input directories. All users, songs and malformed lines are synthetic."""

import json

# 2018-11-30 00:22:07.796 UTC, a Friday.
FRIDAY_TIMESTAMP_MS = 1543537327796


def write_files(base_dir, files):
    """Write text, lists of lines or bytes to paths relative to ``base_dir`` and return it as a string."""
    for relative_path, content in files.items():
        if isinstance(content, list):
            content = "".join(f"{line}\n" for line in content)
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(base_dir)


def make_play_event(**overrides):
    """Return a JSON log line in which user 1 plays the default song from :func:`make_song_record`."""
    user_fields = {
        "userId": "1",
        "firstName": "Al",
        "lastName": "Vu",
        "gender": "F",
        "level": "free",
        "sessionId": 5,
    }
    play_fields = {
        "page": "NextSong",
        "ts": FRIDAY_TIMESTAMP_MS,
        "song": "Tide",
        "artist": "Ana",
        "length": 200.1,
    }
    return json.dumps(user_fields | play_fields | overrides)


def make_song_record(**overrides):
    """Return a JSON song record with optional field overrides."""
    record = {
        "song_id": "S1",
        "title": "Tide",
        "artist_id": "A1",
        "artist_name": "Ana",
        "duration": 200.1,
        "year": 0,
    }
    return json.dumps(record | overrides)


def get_parquet_mtimes(base_dir):
    """Map each Parquet file under ``base_dir`` to its modification time, for detecting rewrites."""
    return {path: path.stat().st_mtime_ns for path in base_dir.rglob("*.parquet")}
