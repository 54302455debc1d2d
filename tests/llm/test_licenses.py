"""Real headers, identifier lines and titles of common licenses, each found once and under its own name."""

from __future__ import annotations

import pytest

from dbpulse.llm.license_scan import templates

GNU = """ * {what} is free software{stop} you can redistribute it and/or modify
 * it under the terms of the GNU {kind}General Public License as published by
 * the Free Software Foundation{comma} either version {version} of the License, or
 * (at your option) any later version."""


def gnu(kind: str, version: str, what: str = "This program") -> str:
    old = version.startswith("2")
    return GNU.format(kind=kind, version=version, what=what, stop=";" if old else ":", comma=";" if old else ",")


@pytest.mark.parametrize(
    "text, licenses",
    [
        (gnu("", "2"), ["GPL-2.0"]),
        (gnu("", "3"), ["GPL-3.0"]),
        (gnu("Lesser ", "2.1", "This library"), ["LGPL-2.1"]),
        (gnu("Lesser ", "3"), ["LGPL-3.0"]),
        (gnu("Affero ", "3"), ["AGPL-3.0"]),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright (C) 2007", ["GPL-3.0"]),
        ("   Apache License\n   Version 2.0, January 2004\n http://www.apache.org/licenses/", ["Apache-2.0"]),
        ("This file is licensed under the MIT license.", ["MIT"]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later\nint main() {}", ["GPL-2.0"]),
        ("# SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
        # A bare name is no notice with a version, but the notice after it counts.
        ("This work is licensed under the GNU General Public License. Released under the MIT License.", ["MIT"]),
        ("You need a license to drive, and permission to park.", []),
    ],
)
def test_common_headers(text, licenses):
    assert [notice["license"] for notice in templates().find(f"Some words before.\n\n{text}\n\nAnd more after it.")] == licenses
