"""A common token counting interface for `sentencepiece` and `tokenizers` files.

Tokenizers are serialized as their file contents, so executors do not need a copy of the file.
"""

import hashlib
from abc import ABC, abstractmethod
from types import ModuleType

import sentencepiece
import tokenizers

from strikewise.llm.vocabulary import locate

DEFAULT_FILE = "piece_bpe_32k.model"


class Tokenizer(ABC):
    """Base class holding a tokenizer file's contents and the `library` that loads them."""

    library: ModuleType

    def __init__(self, source: bytes):
        self._source = source

    def __reduce__(self):
        return type(self), (self._source,)

    def version_digest(self) -> str:
        """Hash everything that determines tokenization: the file contents and the library version."""
        library_version = f"{self.library.__name__} {self.library.__version__}\n"
        return hashlib.sha256(library_version.encode() + self._source).hexdigest()

    @abstractmethod
    def normalise(self, text: str) -> str:
        """Return a normalised form that two texts share only if they tokenize identically."""

    @abstractmethod
    def count(self, text: str) -> int:
        """Count the tokens in the full text, without adding special tokens."""


class PieceModel(Tokenizer):
    """Tokenizer for `.model` files. Control token strings in the input are treated as plain text."""

    library = sentencepiece

    def __init__(self, source: bytes):
        super().__init__(source)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=source)

    def normalise(self, text: str) -> str:
        return self._model.normalize(text)

    def count(self, text: str) -> int:
        return len(self._model.encode(text))


class JsonPipeline(Tokenizer):
    """Tokenizer for `.json` files. An added token's string in the input encodes as that one token."""

    library = tokenizers

    def __init__(self, source: bytes):
        super().__init__(source)
        self._model = tokenizers.Tokenizer.from_buffer(source)
        self._model.no_truncation()
        self._model.no_padding()
        self._added = [
            token.content for token in self._model.get_added_tokens_decoder().values()
        ]

    def normalise(self, text: str) -> str:
        # Added tokens are extracted before normalisation, so their exact spelling matters.
        if self._model.normalizer is None or any(
            token in text for token in self._added
        ):
            return f"as given:{text}"
        return f"normalised:{self._model.normalizer.normalize_str(text)}"

    def count(self, text: str) -> int:
        return len(self._model.encode(text, add_special_tokens=False))


TOKENIZERS_BY_SUFFIX = {".model": PieceModel, ".json": JsonPipeline}


def read_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer file, defaulting to the 32k SentencePiece model in TOKENIZER_DIR."""
    file = locate(path, DEFAULT_FILE)
    if file.suffix not in TOKENIZERS_BY_SUFFIX:
        raise ValueError(
            f"{file} is none of these kinds of file: {', '.join(TOKENIZERS_BY_SUFFIX)}"
        )
    return TOKENIZERS_BY_SUFFIX[file.suffix](file.read_bytes())
