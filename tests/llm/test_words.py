"""What tasks keep of words while they count and encode them; all texts are made up."""

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from turnscope.llm import packing, vocabulary


def test_word_counts_leave_a_task_in_small_portions():
    texts = pa.array([" ".join(str(n) for n in range(start, start + 1000)) for start in range(0, 300_000, 1000)])
    portions = list(vocabulary._count_words([pa.RecordBatch.from_arrays([texts], ["text"])]))
    assert sum(portion.num_rows for portion in portions) == 300_000
    assert max(portion.num_rows for portion in portions) <= 110_000


def test_early_words_stay_remembered_and_ids_are_those_of_whole_texts(monkeypatch):
    monkeypatch.setattr(packing, "_REMEMBERED", 4)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokens, whole = packing.WordTokens(path), Tokenizer.from_file(path)
    first = ["the The the"]
    later = ["The end, THE END?! it's 'tis don't. naïve Été, a.b x1 12 ,, ?! . K \x1f", "other words: entirely; new", ""]
    for texts in (first, later, first + later):
        expected = [np.array(whole.encode(text, add_special_tokens=False).ids, "<u2").tobytes() for text in texts]
        assert tokens.ids([text.encode() for text in texts]) == expected
    assert b"the" in tokens._known and len(tokens._known) == 4
