import platform
import re
from pathlib import Path

from orderloom.llm.batches import release_memory


def get_anonymous_rss_mb() -> int:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        >> 10
    )


def test_release_memory_returns_fragmented_free_memory_to_os():
    blocks = [b"x" * 100_000 for _ in range(1000)]
    release_memory()
    rss_before_mb = (
        get_anonymous_rss_mb() if platform.libc_ver()[0] == "glibc" else None
    )
    blocks = blocks[9::10]
    release_memory()
    assert rss_before_mb is None or rss_before_mb - get_anonymous_rss_mb() > 60
    assert set(blocks) == {b"x" * 100_000}
