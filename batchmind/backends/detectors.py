"""Object-detector backends and remote-endpoint transports.

``HashingDetector`` is a deterministic test detector: its candidates are a
function of the image's pixel-byte sum and size, so detection pipelines can be
checked offline. ``HashingEndpoint`` plays a remote scoring endpoint that
speaks the records/predictions envelopes and fails for some images.
"""

from __future__ import annotations

import base64
import json
import urllib.error
import urllib.request
from dataclasses import dataclass

from batchmind.backends.text import retry_after
from batchmind.codecs import raster


def hashing_candidates(b: int, width: int, height: int):
    """All candidates ``([xc, yc, w, h], score)`` of the test detector, in order."""
    out = []
    for k in range((b + width + height) % 5):
        xc = (7 * b + 13 * k) % (width + 16) - 8 + k / 4
        yc = (11 * b + 5 * k) % (height + 8) - 3.5
        w = (b + 3 * k) % 23 + 0.75
        h = (3 * b + k) % 19 + 0.5
        out.append(([float(xc), float(yc), float(w), float(h)], ((5 * b + 29 * k) % 64) / 64))
    return out


class HashingDetector:
    def detect(self, height: int, width: int, bgr: bytes, threshold: float):
        """Boxes and scores strictly above ``threshold``, in candidate order."""
        b = raster.byte_sum(bgr) % 256
        kept = [(box, s) for box, s in hashing_candidates(b, width, height) if s > threshold]
        return [k[0] for k in kept], [k[1] for k in kept]


@dataclass(frozen=True)
class HashingDetectorSpec:
    def create(self):
        return HashingDetector()


class HashingEndpoint:
    """In-process stand-in for a scoring endpoint.

    It decodes the request's base64 image, answers with the test detector at the
    request's threshold inside a predictions envelope, refuses undecodable
    images with HTTP 400, and gives no answer for images whose byte sum mod 256
    is divisible by 13.
    """

    def post(self, endpoint: str, body: str) -> tuple[int, str]:
        rec = json.loads(body)["dataframe_records"][0]
        decoded = raster.try_decode(base64.b64decode(rec["image_data"]))
        if decoded is None:
            return 400, json.dumps({"error_code": "BAD_REQUEST", "message": "image could not be decoded"})
        height, width, bgr = decoded
        b = raster.byte_sum(bgr) % 256
        if b % 13 == 0:
            raise TimeoutError("no answer from endpoint")
        boxes, scores = HashingDetector().detect(height, width, bgr, float(rec["conf_threshold"]))
        return 200, json.dumps({"predictions": [{"boxes": boxes, "confidence": scores}]})


@dataclass(frozen=True)
class HashingEndpointSpec:
    def create(self):
        return HashingEndpoint()


class RateLimited(Exception):
    """The endpoint asked the caller to slow down; ``retry_after`` is its requested wait in seconds, if any."""

    def __init__(self, retry_after: float | None):
        super().__init__(f"rate limited, retry after {retry_after}")
        self.retry_after = retry_after


class HttpEndpoint:
    """POSTs records envelopes to ``{base_url}/{endpoint}/invocations``."""

    def __init__(self, base_url: str, token_env: str, timeout_s: float):
        import os
        self.base_url = base_url.rstrip("/")
        self.token = os.environ.get(token_env, "")
        self.timeout_s = timeout_s

    def post(self, endpoint: str, body: str) -> tuple[int, str]:
        req = urllib.request.Request(
            f"{self.base_url}/{endpoint}/invocations", data=body.encode("utf-8"),
            headers={"Content-Type": "application/json", "Authorization": f"Bearer {self.token}"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as exc:
            if exc.code == 429:
                raise RateLimited(retry_after(exc.headers, None)) from exc
            return exc.code, exc.read().decode("utf-8", "replace")


@dataclass(frozen=True)
class HttpEndpointSpec:
    base_url: str
    token_env: str = "ENDPOINT_TOKEN"
    timeout_s: float = 30.0

    def create(self):
        return HttpEndpoint(self.base_url, self.token_env, self.timeout_s)
