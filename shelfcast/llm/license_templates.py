"""Standard notice and grant texts for common licenses, labeled by SPDX identifier."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text variant. A match must contain the ``required`` words, which distinguish similar licenses."""

    license: str
    text: str
    required: str = ""


_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice shall be included in all copies or substantial portions of the
    Software."""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
_BSD_NO_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License. You may obtain a copy of the License at"""
_GNU_HEADER = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} General Public License
    as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
    later version."""
_MOZILLA_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE_HEADER = (
    "This is free and unencumbered software released into the public domain."
)

# (SPDX prefix, qualifier before "General Public License", version)
_GNU_LICENSES = [
    ("GPL", "", "2"),
    ("GPL", "", "3"),
    ("LGPL", "Lesser", "2.1"),
    ("LGPL", "Lesser", "3"),
    ("AGPL", "Affero", "3"),
]

# Creative Commons abbreviations mapped to their full names.
_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_gnu_templates():
    for family, kind, version in _GNU_LICENSES:
        spdx_id = f"{family}-{float(version)}"
        required = f"GNU {kind} {version}"
        yield LicenseTemplate(
            spdx_id,
            f"under the GNU {kind} General Public License, version {version}",
            required,
        )
        yield LicenseTemplate(
            f"{spdx_id}-or-later",
            _GNU_HEADER.format(kind=kind, version=version),
            f"{required} later",
        )


def _build_creative_commons_templates():
    for abbreviation, full_name in _COMMONS_TERMS.items():
        for version in ("3.0", "4.0"):
            for text in (
                f"CC {abbreviation} {version}",
                f"Creative Commons {full_name} {version}",
            ):
                yield LicenseTemplate(f"CC-{abbreviation}-{version}", text, text)


STANDARD_TEMPLATES = (
    LicenseTemplate("MIT", _MIT_GRANT),
    LicenseTemplate("MIT", "under the MIT License", "MIT"),
    LicenseTemplate("ISC", _ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", _BSD_GRANT),
    LicenseTemplate("BSD-3-Clause", _BSD_GRANT + _BSD_NO_ENDORSEMENT, "endorse"),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER, "Apache 2"),
    LicenseTemplate("Apache-2.0", "under the Apache License, Version 2.0", "Apache 2"),
    LicenseTemplate("MPL-2.0", _MOZILLA_HEADER, "Mozilla 2"),
    LicenseTemplate("Unlicense", _UNLICENSE_HEADER, "unencumbered"),
    LicenseTemplate("CC0-1.0", "CC0 1.0", "CC0"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *_build_gnu_templates(),
    *_build_creative_commons_templates(),
)
