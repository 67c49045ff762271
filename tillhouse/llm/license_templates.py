"""Text templates for detecting common licences, keyed by SPDX identifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licence titles as they appear in one-line notices.
_LICENSE_TITLES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "ISC": ("the ISC License",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-2.0": (
        "the Mozilla Public License 2.0",
        "the Mozilla Public License, Version 2.0",
    ),
    "Unlicense": ("the Unlicense",),
}
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_GNU_GRANT_TEMPLATE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} of "
    "the License, or (at your option) any later version."
)

# The standard header or grant clause of each licence.
_LICENSE_GRANTS = {
    "AGPL-3.0": _GNU_GRANT_TEMPLATE.format("Affero General", 3),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at. Unless "
        "required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."
    ),
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": (
        f"{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors may be "
        "used to endorse or promote products derived from this software without specific prior "
        "written permission."
    ),
    "GPL-2.0": _GNU_GRANT_TEMPLATE.format("General", 2),
    "GPL-3.0": _GNU_GRANT_TEMPLATE.format("General", 3),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "LGPL-3.0": _GNU_GRANT_TEMPLATE.format("Lesser General", 3),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    RIGHTS_RESERVED: "All rights reserved.",
}


def get_standard_license_texts() -> list[tuple[str, str]]:
    """Return (licence id, text) pairs for SPDX tags, titles, one-line notices and grant clauses."""
    title_pairs = [
        (license_id, title)
        for license_id, titles in _LICENSE_TITLES.items()
        for title in titles
    ]
    return [
        *(
            (license_id, f"SPDX-License-Identifier: {license_id}")
            for license_id in _LICENSE_TITLES
        ),
        *(
            (license_id, title.removeprefix("the "))
            for license_id, title in title_pairs
        ),
        *(
            (license_id, f"{prefix} {title}")
            for license_id, title in title_pairs
            for prefix in _NOTICE_PREFIXES
        ),
        *_LICENSE_GRANTS.items(),
    ]


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Build the (``license``, ``text``) template DataFrame. Use a union to add full texts."""
    license_ids, license_texts = zip(*get_standard_license_texts())
    rows = F.arrays_zip(F.lit(list(license_ids)), F.lit(list(license_texts)))
    return (
        spark.range(1, numPartitions=1).select(F.inline(rows)).toDF("license", "text")
    )
