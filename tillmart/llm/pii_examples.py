"""Generate synthetic training examples for the PII tagger from an unannotated corpus.

Sentences that introduce a synthetic name or phone number are inserted between the lines of sampled
documents. Names are built by concatenating words from the sample, so the tagger cannot memorize
them and must learn from context and repetition. The sampled documents provide negative examples.
"""

import random
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.llm import tasks
from tillmart.llm.pii_patterns import Span

Example = tuple[str, list[Span]]

# Context cues that precede a person's name, in English, German, French and Spanish.
PERSON_CUES = (
    "Dear",
    "Hello",
    "Hi",
    "my name is",
    "Regards,",
    "Sincerely,",
    "contact",
    "Author:",
    "Name:",
    "Mr.",
    "Mr",
    "Mrs.",
    "Mrs",
    "Ms.",
    "Dr.",
    "Prof.",
    "Herr",
    "Frau",
    "mein Name ist",
    "Monsieur",
    "Madame",
    "je m'appelle",
    "señor",
    "señora",
    "me llamo",
)
# Context cues that distinguish phone numbers from other numbers.
PHONE_CUES = (
    "Tel:",
    "Tel.",
    "Phone:",
    "phone",
    "Mobile",
    "Fax:",
    "call",
    "Telefon:",
    "Téléphone :",
    "Teléfono:",
)
OTHER_NUMBER_CUES = ("", "", "", "Order", "pages", "Invoice:", "No.", "Total:", "+1")
NUMBER_FORMATS = (
    "###-###-####",
    "(###) ###-####",
    "###-####",
    "#### ######",
    "## ## ## ## ##",
)
CUE_PATTERN = re.compile(
    rf"\b(?i:{'|'.join(map(re.escape, PERSON_CUES + PHONE_CUES))}) [^a-z]"
)

MIN_EXAMPLES = 300
# Common words for building sentences when the sample's vocabulary is small.
FALLBACK_WORDS = """the of and to in is was that for it with as on at by from this we they went came
    said wrote there later again about after home work week house road rain good new"""


def sample_texts(
    docs: DataFrame, max_texts: int = 300, max_chars: int = 1000, text: str = "text"
) -> list[str]:
    """Deterministically sample up to ``max_texts`` passages of at most ``max_chars`` characters.

    Texts of any length are split into passages, which are then sampled uniformly.
    """
    texts = docs.select(tasks.sanitize_text(text).alias("text")).withColumn(
        "hash", F.xxhash64("text")
    )
    sizes = (
        texts.select("hash", F.length("text").alias("size"))
        .filter("size > 0")
        .distinct()
    )
    start = F.explode(F.sequence(F.lit(1), "size", F.lit(max_chars))).alias("start")
    passage_starts = sizes.select("hash", start).orderBy(
        F.xxhash64("hash", "start"), "hash", "start"
    )
    sampled_texts = texts.join(F.broadcast(passage_starts.limit(max_texts)), "hash")
    passages = sampled_texts.select(
        F.substring("text", F.col("start"), max_chars).alias("text")
    ).distinct()
    return sorted(row.text for row in passages.collect())


def generate_synthetic_examples(texts: Sequence[str], seed: int = 0) -> list[Example]:
    """Build annotated examples by inserting synthetic sentences into ``texts``.

    Fully synthetic examples are added if needed to reach ``MIN_EXAMPLES``.
    """
    rng = random.Random(seed)
    # Drop texts that may already contain PII, which the tagger would otherwise learn to ignore.
    texts = [text for text in texts if not CUE_PATTERN.search(text)]
    corpus_text = " ".join([*texts, FALLBACK_WORDS]).lower()
    words = re.findall(r"[^\W\d_]{2,}", corpus_text)
    base_texts = [*texts, *[""] * (MIN_EXAMPLES - len(texts))]
    return [_generate_example(base_text, words, rng) for base_text in base_texts]


def _generate_example(base_text: str, words: list[str], rng: random.Random) -> Example:
    def generate_filler() -> str:
        """Generate a few words, some out-of-vocabulary, so unknown neighbours carry no signal."""
        sizes = rng.choices((1, 3), k=rng.randrange(4))
        return " ".join("".join(rng.choices(words, k=size)) for size in sizes)

    # Upper- and title-case lines teach the tagger that capitalization alone does not imply a name.
    case_fns = rng.choices(
        (str, str.upper, str.title), (8, 1, 1), k=len(base_text.splitlines())
    )
    lines = [
        ("", case_fn(line), None, "")
        for case_fn, line in zip(case_fns, base_text.splitlines())
    ]
    for cue, entity, kind in _generate_entities(words, rng):
        prefix = f"{generate_filler().capitalize()} {cue} ".lstrip()
        suffix = f" {generate_filler()}".rstrip() + rng.choice(".....,,!?:")
        # Wrap some cue-less mentions in quotes or parentheses, which should not predict the label.
        if not cue and rng.random() < 0.15:
            left, right = rng.choice(('""', "''", "()"))
            prefix, suffix = prefix + left, right + suffix
        lines.insert(rng.randint(0, len(lines)), (prefix, entity, kind, suffix))

    text, spans = "", []
    for prefix, entity, kind, suffix in lines:
        text += prefix
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(entity)))
        text += entity + suffix + rng.choice("\n\n ")
    return text, spans


def _generate_entities(
    words: list[str], rng: random.Random
) -> Iterator[tuple[str, str, str | None]]:
    """Yield ``(cue, entity, kind)``. Only the cue distinguishes a name from other proper nouns."""

    def generate_proper_noun() -> list[str]:
        return [
            "".join(rng.choices(words, k=3)).capitalize()
            for _ in range(rng.randint(1, 2))
        ]

    def generate_number() -> str:
        return re.sub("#", lambda _: str(rng.randrange(10)), rng.choice(NUMBER_FORMATS))

    for kind in ("name", "name", "name", None, None, None):
        noun = generate_proper_noun()
        yield rng.choice(PERSON_CUES) if kind else "", " ".join(noun), kind
        for mention in rng.choices(
            [" ".join(noun), *noun], k=rng.choice((0, 0, 1, 2, 4))
        ):
            yield "", mention.upper() if rng.random() < 0.15 else mention, kind
        # Some names are also common words, such as Rose and Baker.
        if rng.random() < 0.25:
            yield "", rng.choice(noun).lower(), None
    yield rng.choice(PHONE_CUES), generate_number(), "phone"
    yield rng.choice(OTHER_NUMBER_CUES), generate_number(), None
    yield rng.choice(PERSON_CUES + PHONE_CUES), rng.choice(words), None
    repeated_word = rng.choice([rng.choice(words).title(), *generate_proper_noun()])
    yield "", rng.choice((" ", ", ", ". ", "! ")).join(
        [repeated_word] * rng.randint(2, 12)
    ), None
