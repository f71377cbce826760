"""Text templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A template that assigns ``label`` to blocks containing at least ``percent`` of the distinct tokens in ``text``.

    Tokens are words, or word bigrams if ``paired`` is set. Short names need bigrams because their few words can
    co-occur by chance. If ``literal`` is set, the positions of exact phrase matches are also reported.
    """

    label: str
    text: str
    percent: int = 100
    literal: bool = False
    paired: bool = False


# Short license names, for which every bigram must match, followed by the standard license notices.
TEMPLATES = (
    LicenseTemplate("mit", "under the MIT license", literal=True, paired=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", literal=True, paired=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", literal=True, paired=True),
    LicenseTemplate("mit", "the MIT license", paired=True),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", paired=True
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA", paired=True),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", paired=True),
    LicenseTemplate("cc0", "CC0 1.0 Universal", paired=True),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2", paired=True),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3", paired=True),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", paired=True),
    LicenseTemplate("agpl", "GNU Affero General Public License", paired=True),
    LicenseTemplate("mpl-2", "Mozilla Public License 2.0", paired=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved", paired=True),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
        percent=80,
    ),
    LicenseTemplate(
        "apache-2",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License.",
        percent=80,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
        percent=80,
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        percent=85,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        percent=95,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        percent=90,
    ),
)
