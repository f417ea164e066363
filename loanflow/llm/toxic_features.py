"""The dense features of a text that its toxicity is scored by.

These functions run inside tasks, so this module imports nothing that only the
learning needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from loanflow.llm.shingles import mix, text_chunks, word_hashes

NEAR_WORDS = 4

# Insults and terms of contempt.
INSULTS = """
    arrogant bastard bitch brainless clown coward creep crap cretin degenerate despicable disgrace disgusting dirtbag
    dumb dumbass fool filth filthy freak garbage hate hateful hideous idiot idiotic idiots ignorant imbecile jerk kill
    lame liar loser losers lowlife lunatic maggot moron moronic morons nasty parasite pathetic pig psycho rat repulsive
    rubbish scum scumbag shameful shit sick slime stupid stupidity subhuman thug trash twit ugly useless vermin
    weakling weirdo worm worthless wretch
    abschaum arschloch dumm idioten müll versager widerlich connard crétin imbécile merde minable ordure
    asqueroso basura estúpido idiota imbécil inútil mierda patético
""".split()
SECOND_PERSON = "you your yours yourself yourselves u ur youre du dich dir dein deine euch tu te toi ton vous votre usted ustedes tus".split()
# Signs that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}
FEATURES = ("words", "insults", "insult_rate", "insults_near_you", "disguised_insults", "disguised_rate", "you_rate",
            "capital_share", "punctuation_share", "exclamation_rate",
            "learned", "learned_rate", "learned_near_you", "disguised_learned", "disguised_learned_rate")


def _alphabet(disguises: dict[str, str]) -> np.ndarray:
    """Letters for ``word_hashes``: ASCII letters without case and all bytes over 127; the rest separates words."""
    letters = np.zeros(256, np.uint64)
    for b in (*range(97, 123), *range(128, 256)):
        letters[b] = b
    letters[65:91] = letters[97:123]
    for sign, letter in disguises.items():
        letters[ord(sign)] = ord(letter)
    return np.where(letters > 0, mix(letters), letters)


PLAIN, UNMASKED = _alphabet({}), _alphabet(DISGUISES)


def _hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return np.unique(word_hashes(data, np.array([0, len(data)]), PLAIN)[0])


_INSULTS, _YOU = _hashes(INSULTS), _hashes(SECOND_PERSON)
_KIND = np.zeros((256, 4), np.int64)  # letters, capitals, punctuation, exclamation marks
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)], 0] = 1
_KIND[65:91, 1] = 1
_KIND[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)], 2] = 1
_KIND[33, 3] = 1


def _per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[first[1:]] - total[first[:-1]]


def text_features(texts: pa.Array, learned: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for every text; all are 0 for a null or empty one.  ``learned`` has hashes of further insults."""
    rows = [np.zeros((0, len(FEATURES)))]
    for _, data, offsets in text_chunks(texts):
        words, first = word_hashes(data, offsets, PLAIN)
        you = np.isin(words, _YOU)
        near = np.convolve(you, np.ones(2 * NEAR_WORDS + 1), "same")[: len(you)] > 0 if len(you) > 2 * NEAR_WORDS else np.full(len(you), you.any())
        unmasked, first_unmasked = word_hashes(data, offsets, UNMASKED)
        count = np.diff(first)
        letters, capitals, marks, shouts = (_per_text(_KIND[data, k], offsets) for k in range(4))
        n, size = np.maximum(1, count), np.maximum(1, np.diff(offsets))

        def rates(lexicon: np.ndarray) -> list[np.ndarray]:
            found = np.isin(words, lexicon)
            plain = _per_text(found, first)
            disguised = np.maximum(0, _per_text(np.isin(unmasked, lexicon), first_unmasked) - plain)
            return [plain, plain / n, _per_text(found & near, first), disguised, disguised / n]

        rows.append(np.column_stack([
            np.log1p(count), *rates(_INSULTS), _per_text(you, first) / n, capitals / np.maximum(1, letters), marks / size, shouts / n,
            *rates(learned)]))
    return np.concatenate(rows)


def feature_rows(batches: Iterator[pa.RecordBatch], learned: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = text_features(batch["text"], learned)
        yield pa.record_batch({"doc_id": batch["doc_id"]} | {name: pa.array(values[:, i].copy()) for i, name in enumerate(FEATURES)})


def word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct word hashes of every text."""
    for batch in batches:
        at = 0
        for _, data, offsets in text_chunks(batch["text"]):
            words, first = word_hashes(data, offsets, PLAIN)
            sets = [np.unique(words[a:b]) for a, b in zip(first[:-1], first[1:])]
            of = pa.array(np.repeat(np.arange(at, at + len(sets)), [len(x) for x in sets]))
            yield pa.record_batch({"doc_id": batch["doc_id"].take(of), "label": batch["label"].take(of),
                                   "word": pa.array(np.concatenate(sets).view(np.int64))})
            at += len(sets)
