"""Default license name and notice templates for the license scanner."""

from __future__ import annotations

import tomllib
from collections.abc import Iterator
from importlib.resources import files
from itertools import product
from typing import NamedTuple

# Creative Commons condition codes mapped to their spelling variants.
_CC_CONDITIONS = {
    "by": ("Attribution",),
    "nc": ("NonCommercial", "Non-Commercial"),
    "nd": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
    "sa": ("ShareAlike", "Share Alike"),
}
_CC_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


class Template(NamedTuple):
    """A text pattern that identifies a license.

    Attributes:
        base: Requires an exact match, which is reported regardless of overlapping matches.
        exact: Requires an exact match, as for a name in which every word matters.
        fallback: Applies only to documents in which no non-fallback template matches.
    """

    label: str
    text: str
    base: bool = False
    exact: bool = False
    fallback: bool = False


def parse_templates(toml_text: str) -> Iterator[Template]:
    """Parse templates from a TOML string in the format of `license_notices.toml`.

    Each paragraph of a notice becomes its own template, so it still matches when quoted alone.
    """
    for label, entry in tomllib.loads(toml_text).items():
        spdx_tags = [
            f"SPDX-License-Identifier: {identifier}"
            for identifier in entry.get("spdx", ())
        ]
        for name in (*entry.get("names", ()), *spdx_tags):
            yield Template(label, name, exact=True)
        for paragraph in filter(str.strip, entry.get("notice", "").split("\n\n")):
            yield Template(label, paragraph)


def _build_creative_commons_templates() -> Iterator[Template]:
    for code in _CC_LICENSES:
        spellings = product(
            *[_CC_CONDITIONS[condition] for condition in code.split("-")]
        )
        names = [
            " ".join(["Creative Commons", *conditions]) for conditions in spellings
        ]
        # Without a version or a second condition, "cc by" is too common in ordinary text.
        names += [
            f"CC {code} {version}"
            for version in (_CC_VERSIONS if code == "by" else [""])
        ]
        for name in (*names, f"creativecommons.org/licenses/{code}"):
            yield Template(f"cc-{code}", name, exact=True)


TEMPLATES = (
    Template("mit", "MIT License", base=True),
    Template("apache", "Apache License", base=True),
    Template("gpl", "General Public License", base=True),
    *parse_templates(
        (files(__package__) / "license_notices.toml").read_text(encoding="utf-8")
    ),
    *_build_creative_commons_templates(),
    Template("proprietary", "All rights reserved", exact=True, fallback=True),
)
