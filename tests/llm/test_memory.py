"""Workers keep little of the memory that a stage needed."""

import re

import numpy as np
import pyarrow as pa

from factorpanel.llm import textcodes
from factorpanel.llm.memory import released


def _private_megabytes():
    with open("/proc/self/status") as file:
        return int(re.search(r"RssAnon:\s+(\d+)", file.read())[1]) >> 10


def test_a_stage_gives_its_memory_back():
    def stage(batches):
        for batch in batches:
            textcodes.powers(1 << 23)
            held = [np.ones(1 << 12) for _ in range(1 << 13)]
            yield pa.RecordBatch.from_arrays([pa.array([len(held)])], ["n"])

    before = _private_megabytes()
    found = [b.column(0)[0].as_py() for b in released(stage)(iter([None]))]
    assert found == [1 << 13] and len(textcodes._powers["up"]) == 1
    assert _private_megabytes() - before < 100
