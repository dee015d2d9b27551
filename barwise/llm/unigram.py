"""Count the tokens of texts under a unigram model, sharing work between words.

A piece at place r of the vocabulary gets the probability that Zipf's law gives
its rank, so nothing is trained. A word is cut into the pieces with the highest
product of probabilities. The best score of each prefix (the forward score)
depends on that prefix alone: over the sorted distinct words of a batch, which
is the depth-first order of their trie, it is worked out once for each prefix,
and every word keeps the token count at its end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.bpe import Endings, text_groups
from barwise.llm.text import unused

MARK = "▁"  # stands for the space before a word
KEPT_WORDS = 600_000

_state: dict[str, WordCounter] = {}


def read_pieces(path: str) -> dict[str, float]:
    """Log-probability of each ordinary piece of a SentencePiece vocabulary, by its rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ranked = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / r for r in range(1, len(ranked) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(ranked, 1)}


class WordCounter:
    """Token counts of words, kept for the words met so far."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.endings = Endings(pieces)
        self.byte = min(pieces.values(), default=0.0) - 10  # a character without a piece costs this for each byte
        self.counts: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        """Carry forward scores along the trie of distinct words."""
        if len(self.counts) + len(words) > KEPT_WORDS:
            self.counts.clear()
        pieces, after, path = self.pieces, self.endings.after, ""
        scores, tokens, states = [0.0], [0], [""]
        for word in sorted(words - self.counts.keys()):
            marked, shared, most = MARK + word, 0, len(path)
            while shared < most and path[shared] == marked[shared]:
                shared += 1
            del scores[shared + 1 :], tokens[shared + 1 :], states[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                state, ending = after(states[-1] + marked[end - 1])
                best, count = -math.inf, 0
                for piece in ending:
                    start = end - len(piece)
                    score, n = scores[start] + pieces[piece], tokens[start] + 1
                    if score > best or score == best and n < count:
                        best, count = score, n
                if not ending or len(ending[-1]) > 1:  # the letter is no piece of its own
                    size = len(marked[end - 1].encode())
                    if scores[end - 1] + size * self.byte > best:
                        best, count = scores[end - 1] + size * self.byte, tokens[end - 1] + size
                states.append(state)
                scores.append(best)
                tokens.append(count)
            self.counts[word] = tokens[-1]
            path = marked


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` to every row, from its whole ``text``.

    Words are split at white space. A null or empty text has none. Of equally
    likely cuts the one with fewer tokens counts; a character that no piece
    covers counts as its UTF-8 bytes.
    """
    fields = [f for f in docs.schema.fields if f.name not in ("n_words", "n_tokens")]
    read = unused("_read", docs.columns)
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(vocabulary_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary_path not in _state:
            _state[vocabulary_path] = WordCounter(shared.value)
        counter = _state[vocabulary_path]
        for batch in batches:
            n_words, n_tokens = [], []
            for texts in text_groups(batch.column(read)):
                split = [t.split() for t in texts]
                counter.learn(set().union(*split))
                n_words += map(len, split)
                n_tokens += [sum(map(counter.counts.__getitem__, words)) for words in split]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in fields], pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                [*[f.name for f in fields], "n_words", "n_tokens"])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in fields], "n_words long, n_tokens long"])
    return docs.select(*[f.name for f in fields]).withColumn(read, F.coalesce("text", F.lit(""))).mapInArrow(count, schema)
