from __future__ import annotations

import gc
import os
import weakref

from riverscore.llm.remembered import worker_encoder
from riverscore.llm.text_duplicates import shingles
from riverscore.llm.worker_memory import forget


def test_a_worker_keeps_what_one_stage_learned():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = weakref.ref(worker_encoder(path))
    assert encoder() is worker_encoder(path)
    shingles("words of another stage")
    gc.collect()
    assert encoder() is None
    again = weakref.ref(worker_encoder(path))
    forget()
    gc.collect()
    assert again() is None
