"""Plain Python reference implementations used to verify several operators."""

import base64
import hashlib
import math
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from tests.llm.support import lowercase_ascii, split_words

END_TOKEN = None


def build_reference_tokenizer(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]


def sequence_lengths(segments, capacity):
    """Return the length of each sequence, asserting that its segments are contiguous and fit within ``capacity``."""
    lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id]
        lengths[segment.sequence_id] += segment.length
    assert max(lengths.values()) <= capacity and set(lengths) == set(
        range(len(lengths))
    )
    return lengths


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class ReferenceLanguageModel:
    def __init__(self, texts, strength):
        self.strength, self.counts = strength, Counter()
        for text in texts:
            self.counts.update(
                ngram[start:]
                for ngram in self.grams(text)
                for start in range(len(ngram))
            )
        self.words = {
            ngram[0]: count for ngram, count in self.counts.items() if len(ngram) == 1
        }
        self.tokens = sum(self.words.values())

    @staticmethod
    def grams(text):
        tokens = [END_TOKEN, *split_words(lowercase_ascii(text)), END_TOKEN]
        return [
            tuple(tokens[max(end - 3, 0) : end]) for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.words.get(ngram[0], 0) + 1) / (
                self.tokens + len(self.words) + 1
            )
        prior = self.strength * self.probability(ngram[1:])
        return (self.counts[ngram] + prior) / (self.counts[ngram[:-1]] + self.strength)

    def figures(self, text):
        counts = [self.words.get(ngram[-1], 0) for ngram in self.grams(text)]
        base_score = sum(
            math.log10((count + 1) / (self.tokens + len(self.words) + 1))
            for count in counts
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            sum(math.log10(self.probability(g)) for g in self.grams(text)),
        )
