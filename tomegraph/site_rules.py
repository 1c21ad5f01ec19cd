"""Site-specific URL and HTML markup rules."""

from __future__ import annotations

import json
from dataclasses import dataclass, fields
from pathlib import Path


@dataclass(frozen=True)
class SiteRules:
    """Matching rules for the extractors. A tuple rule matches any of its values.

    Listing and content classes match any one of an element's CSS classes; the others must match its entire
    class attribute. Crawl seeds are the index page links that contain a match for ``seed_pattern`` and none
    of ``seed_exclusions``.
    """

    listing_ending: str = "/all-spells/"
    listing_classes: tuple[str, ...] = ("ogn-childpages",)
    content_classes: tuple[str, ...] = ("article-content",)
    description_marker: str = "DESCRIPTION"

    index_ending: str = "/monster-listings/"
    seed_pattern: str = "monster-listings/[a-z]+/[a-z]"
    seed_exclusions: tuple[str, ...] = ("templates/",)
    hub_texts: tuple[str, ...] = ("Subpages",)
    child_classes: tuple[str, ...] = ("page new parent",)

    name_classes: tuple[str, ...] = ("title",)
    level_classes: tuple[str, ...] = ("level",)
    spell_classes: tuple[str, ...] = ("spell",)

    def __post_init__(self):
        for field in fields(self):
            value = getattr(self, field.name)
            if isinstance(field.default, tuple):
                object.__setattr__(
                    self,
                    field.name,
                    (value,) if isinstance(value, str) else tuple(value),
                )

    @classmethod
    def from_file(cls, path: str) -> SiteRules:
        """Return the default rules with overrides from a local JSON file."""
        return cls(**json.loads(Path(path).read_text("utf-8")))


DEFAULT_RULES = SiteRules()
