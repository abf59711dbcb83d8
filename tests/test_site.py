"""Tests for HTTP fetching. The site, its responses and the API key are all fake."""

import io
import json
import time
import urllib.error
import urllib.request

import pytest

from playlog.plans.core_load import load_core
from playlog.plans.user_load import load_users
from playlog.sources.site import (
    Site,
    fetch_snapshot,
    fetch_user_listing,
    make_site_fetcher,
    http_transport,
)


def test_http_transport_returns_status_and_body(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        if "refused" in url:
            raise urllib.error.HTTPError(
                url, 429, "slow down", {}, io.BytesIO(b"later")
            )
        if "silent" in url:
            raise TimeoutError
        return FakeResponse(url.encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    get = http_transport("https://site.invalid/v1/", "made up")
    assert get("a.json") == (200, "https://site.invalid/v1/a.json?apikey=made+up")
    assert (get("refused"), get("silent")) == ((429, "later"), (None, None))
