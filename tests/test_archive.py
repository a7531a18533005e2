from __future__ import annotations

import json
import os
import tempfile
import zipfile

from cadenza.operators import corpus as C
from cadenza.sources.archive import ingest_corpus


def test_ingest_expands_archives_and_reports_bad_files(spark):
    def _made_up_decoder(data: bytes) -> dict:
        """Reads the made-up JSON stand-in for MIDI bytes used by this test."""
        import json as js
        return js.loads(data.decode("utf-8"))

    folder = tempfile.mkdtemp(prefix="cadenza-archive-")
    # Made-up archive members: JSON in place of real MIDI bytes, one broken member, one text file.
    good = {"ticks_per_beat": 480, "meters": [[0, 4, 4]], "tempos": [[0, 120.0]],
            "notes": [[0, False, 0, 480, 60, 64], [0, False, 480, 960, 62, 64]]}
    with zipfile.ZipFile(os.path.join(folder, "a.zip"), "w") as zf:
        zf.writestr("corpus/a/one.MID", json.dumps(good))
        zf.writestr("corpus/a/two.midi", "not json")
        zf.writestr("corpus/a/readme.txt", "text")
    with open(os.path.join(folder, "loose.mid"), "w") as f:
        f.write(json.dumps(good))
    pieces, notes, status = ingest_corpus(spark, folder, _made_up_decoder, partitions=2)
    st = sorted((r.path.split("/")[-1], r.status) for r in status.collect())
    assert st == [("loose.mid", "decoded"), ("one.MID", "decoded"), ("two.midi", "unreadable")]
    assert notes.count() == 4
    checked = {r.status for r in C.validate_pieces(pieces, notes).collect()}
    assert checked == {"ok", "bad_header"}
