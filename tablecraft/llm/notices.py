"""Wording by which files name their licence.

``PHRASES`` are short names; each of their places counts. ``NOTICES`` are longer passages,
which files often wrap, shorten or fill in; ``keys`` are the parts that a notice can't lack.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    label: str
    text: str
    keys: tuple[str, ...]


PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

NOTICES = (
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
        "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("free of charge", "deal in the software without restriction"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee", "appear in all copies"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        ("source and binary forms", "following conditions are met"),
    ),
    Notice(
        "apache-2",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
        ("apache license", "except in compliance with the license"),
    ),
    Notice("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license", "2 0")),
    Notice(
        "gpl-2",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation; either version 2 of the License",
        ("gnu general public license", "version 2"),
    ),
    Notice(
        "gpl-3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation, either version 3 of the License",
        ("gnu general public license", "version 3"),
    ),
    Notice("gpl-2", "licensed under the GNU General Public License, version 2", ("gnu general public license", "version 2")),
    Notice("gpl-3", "licensed under the GNU General Public License, version 3", ("gnu general public license", "version 3")),
    Notice(
        "lgpl",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the "
        "Free Software Foundation",
        ("gnu lesser general public license",),
    ),
    Notice(
        "agpl",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the "
        "Free Software Foundation",
        ("gnu affero general public license",),
    ),
    Notice(
        "cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution 4 0",)
    ),
    Notice(
        "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        ("creative commons attribution sharealike",),
    ),
    Notice(
        "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        ("creative commons attribution noncommercial 4 0",),
    ),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ("unencumbered software", "public domain")),
)
