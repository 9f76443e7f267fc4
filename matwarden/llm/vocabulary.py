"""Tokenizer files for the ``tokenizers`` library, read once and shipped to the executors."""

import functools
import json
import os
from dataclasses import dataclass

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from matwarden.sources.files import Folder

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# Normalization and pre-tokenization steps that a word-end BPE applies before merging bytes.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}


@dataclass(frozen=True)
class TokenizerFile:
    """Holds the JSON ``content`` of a tokenizer file, so executors don't need access to the file."""

    content: str

    @classmethod
    def read(
        cls, spark: SparkSession, path: str | os.PathLike | None = None
    ) -> "TokenizerFile":
        """Read ``path`` from any file system (default: `DEFAULT_TOKENIZER_FILE` in ``$TOKENIZER_DIR``)."""
        path = os.fspath(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        if "://" not in path:
            path = f"file://{os.path.abspath(path)}"
        directory, _, filename = path.rpartition("/")
        return cls(Folder(spark, f"{directory}/.").read_text(filename))

    def load(self) -> Tokenizer:
        """Load the `Tokenizer` with truncation and padding disabled."""
        return _load_tokenizer(self.content)

    def is_word_end_bpe(self) -> bool:
        """Return True for a lowercasing BPE that drops whitespace and uses an end-of-word suffix.

        In such a tokenizer, no token depends on context beyond the nearest whitespace.
        """
        spec = json.loads(self.content)
        model = spec["model"]
        return (
            (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and (spec["pre_tokenizer"] or {}).get("pretokenizers")
            == [_SPLIT_PRE_TOKENIZER, _BYTE_LEVEL_PRE_TOKENIZER]
            and model["type"] == "BPE"
            and bool(model["end_of_word_suffix"])
            and not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            and all(map(_is_plain_added_token, spec["added_tokens"]))
        )


def _is_plain_added_token(added: dict) -> bool:
    """Return True if an added token matches anywhere in the raw text and has no whitespace."""
    text = added["content"]
    return not (added["normalized"] or added["single_word"]) and text.split() == [text]


@functools.lru_cache(maxsize=1)
def _load_tokenizer(content: str) -> Tokenizer:
    # Avoid oversubscription: Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
