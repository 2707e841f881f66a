"""Templates for common license notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice template. A match must contain every `required` word but may omit others."""

    license: str
    text: str
    required: str = ""


# Each entry is (SPDX ID, name used in short notices, required words that distinguish the name).
_LICENSE_NAMES = [
    ("MIT", "the MIT License", "mit"),
    ("ISC", "the ISC License", "isc"),
    ("Apache-2.0", "the Apache License, Version 2.0", "apache 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "bsd 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "bsd 3"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0", "mozilla 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "gnu 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "gnu 3"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "gnu lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "gnu affero 3"),
    ("CC0-1.0", "CC0 1.0 Universal", "cc0"),
    ("CC-BY-4.0", "CC BY 4.0", "cc by 4"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0", "cc by sa 4"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0", "cc by nd 4"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0", "cc by nc 4"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0", "cc by nc sa 4"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0", "cc by nc nd 4"),
    (
        "CC-BY-4.0",
        "a Creative Commons Attribution 4.0 International License",
        "commons attribution 4",
    ),
    (
        "CC-BY-SA-4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "sharealike 4",
    ),
    (
        "CC-BY-NC-4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "noncommercial 4",
    ),
]

_GPL_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)

# Short notices for each name above, followed by the licenses' standard grant clauses and file headers.
TEMPLATES = (
    *(
        LicenseTemplate(license_id, f"{prefix} under {name}", required)
        for license_id, name, required in _LICENSE_NAMES
        for prefix in ("Licensed", "Released", "Distributed")
    ),
    LicenseTemplate("All-Rights-Reserved", "All rights reserved", "rights reserved"),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "apache 2",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "mozilla",
    ),
    LicenseTemplate("GPL-2.0", _GPL_NOTICE.format(2), "gnu 2"),
    LicenseTemplate("GPL-3.0", _GPL_NOTICE.format(3), "gnu 3"),
    LicenseTemplate("BSD-2-Clause", _BSD_CONDITIONS),
    LicenseTemplate("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}", "endorse"),
)
