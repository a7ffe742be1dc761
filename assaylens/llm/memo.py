"""Memory-bounded cache for the encodings of text fragments."""

from collections.abc import Callable

# Python's memory overhead per entry, excluding the key and value contents.
_ENTRY_BYTES = 130


class BoundedCache(dict[str, bytes]):
    """Memoises ``compute``, calling it on each cache miss.

    A full cache evicts its newer half. Frequent words tend to appear early, so they stay cached.
    """

    def __init__(self, compute: Callable[[str], bytes], max_bytes: int = 128 << 20):
        super().__init__()
        self._compute = compute
        self._max_bytes = max_bytes
        self._used_bytes = 0

    def __missing__(self, key: str) -> bytes:
        value = self._compute(key)
        self.remember(key, value)
        return value

    def remember(self, key: str, value: bytes) -> None:
        """Cache ``value`` under ``key``, which must not already be present."""
        self[key] = value
        self._used_bytes += _ENTRY_BYTES + len(key) + len(value)
        if self._used_bytes > self._max_bytes:
            while self._used_bytes > self._max_bytes // 2:
                key, value = self.popitem()
                self._used_bytes -= _ENTRY_BYTES + len(key) + len(value)
