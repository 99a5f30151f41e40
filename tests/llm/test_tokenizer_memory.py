"""Per-process tokenizer caching and eviction after an idle timeout."""

import weakref

from rollmatch.llm import tokenizer


def test_idle_tokenizer_is_evicted_and_reloaded(encoder, plain_ids, monkeypatch):
    encoder.count([b"one"])
    tokenizer_ref = weakref.ref(tokenizer._get_worker_cache()["loaded"])
    encoder.count([b"two"])
    assert tokenizer._get_worker_cache()["loaded"] is tokenizer_ref()

    monkeypatch.setattr(tokenizer, "_IDLE_SECONDS", 0)
    encoder.count([b"three"])
    tokenizer._get_worker_cache()["expiry"].join()
    assert tokenizer_ref() is None
    assert next(encoder.encode([b"four words once more"])).tolist() == plain_ids(
        "four words once more"
    )
