"""Notice templates for well-known licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One form of a license notice. Versions and variants of a license share a ``family``."""

    license: str
    family: str
    text: str


def _build_gnu_templates(
    license_id: str, name: str, version: str, subject: str = "program"
) -> list[LicenseTemplate]:
    header = (
        f"This {subject} is free software: you can redistribute it and/or modify it under the "
        f"terms of the {name} as published by the Free Software Foundation, either version "
        f"{version} of the License, or (at your option) any later version."
    )
    notices = (f"{name}, version {version}", f"{name} v{version}", header)
    return [LicenseTemplate(license_id, "GNU", notice) for notice in notices]


def _build_creative_commons_templates(
    code: str, name: str, version: str
) -> list[LicenseTemplate]:
    notices = (f"under CC {code} {version}", f"Creative Commons {name} {version}")
    return [LicenseTemplate(f"CC-{code}-{version}", "CC", notice) for notice in notices]


_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Short declarations and official standard headers, keyed by SPDX identifier.
_NOTICE_TEXTS = {
    "Apache-2.0": (
        "under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: 1. Redistributions of source "
        "code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "MIT": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "MPL-2.0": (
        "Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "all-rights-reserved": ("All rights reserved",),
}

TEMPLATES = (
    *(
        LicenseTemplate(name, name, text)
        for name, notices in _NOTICE_TEXTS.items()
        for text in notices
    ),
    *_build_gnu_templates("GPL-2.0", "GNU General Public License", "2"),
    *_build_gnu_templates("GPL-3.0", "GNU General Public License", "3"),
    *_build_gnu_templates(
        "LGPL-2.1", "GNU Lesser General Public License", "2.1", subject="library"
    ),
    *_build_gnu_templates("LGPL-3.0", "GNU Lesser General Public License", "3"),
    *_build_gnu_templates("AGPL-3.0", "GNU Affero General Public License", "3"),
    *(
        template
        for code, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for template in _build_creative_commons_templates(code, name, version)
    ),
)
