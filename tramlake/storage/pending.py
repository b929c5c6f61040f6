"""Track validated but unpublished table writes so that a restarted job can reuse them."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from hashlib import sha256
from typing import Any

from tramlake.storage.store import Store, TableVersion

Commit = tuple[Sequence[TableVersion], dict[str, Any]]


def write_once(
    store: Store, note_key: str, inputs: object, write: Callable[[], Commit]
) -> Commit:
    """Return the versions and notes to publish, reusing an interrupted attempt if possible.

    The result of ``write`` is recorded under ``note_key`` until it is published. It is reused only
    if ``inputs`` is unchanged and none of its files have been deleted since. ``inputs`` must
    identify everything that the result depends on.
    """
    input_hash = sha256(json.dumps(inputs).encode()).hexdigest()
    previous_attempt = store.notes.get(note_key)
    if previous_attempt and previous_attempt["inputs"] == input_hash:
        versions = [TableVersion(**version) for version in previous_attempt["versions"]]
        if _unpublished_bytes(store, versions) == previous_attempt["bytes"]:
            return versions, {**previous_attempt["notes"], note_key: None}
    versions, notes = write()
    attempt = {
        "inputs": input_hash,
        "versions": list(map(asdict, versions)),
        "bytes": _unpublished_bytes(store, versions),
        "notes": notes,
    }
    store.publish(notes={note_key: attempt})
    return versions, {**notes, note_key: None}


def _unpublished_bytes(store: Store, versions: Sequence[TableVersion]) -> int:
    published = {
        folder for name in store.tables for folder in store.version(name).folders
    }
    unpublished = {
        folder for version in versions for folder in version.folders
    } - published
    return sum(
        store.folder.size(folder)
        for folder in unpublished
        if store.folder.matches(folder)
    )
