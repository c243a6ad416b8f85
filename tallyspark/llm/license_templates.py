"""Wording of licenses and license notices as templates.

Words are in lower case. [ ] holds words that may be left out; {n} stands for up to n words of any kind.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    label: str
    wording: str


#: Short names that already name a license wherever they stand.
NAMES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)

#: Notices that grant a license, and license texts.
NOTICES = (
    Template("gpl-2.0", "under the [terms of the] gnu general public license [as published by the free software foundation] [either] version 2"),
    Template("gpl-3.0", "under the [terms of the] gnu general public license [as published by the free software foundation] [either] version 3"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("apache-2.0", "licensed under the apache license version 2 0 [the license you may not use this file except in compliance with the license]"),
    Template("cc-by-4.0", "[creative commons] cc by 4 0"),
    Template("cc-by-4.0", "creative commons attribution 4 0 international [public] license"),
    Template("cc-by-sa-4.0", "cc by sa 4 0"),
    Template("cc-by-sa-4.0", "creative commons attribution sharealike 4 0 international [public] license"),
    Template("cc-by-nc-4.0", "cc by nc 4 0"),
    Template("cc-by-nc-4.0", "creative commons attribution noncommercial 4 0 international [public] license"),
    Template("cc-by-nd-4.0", "cc by nd 4 0"),
    Template("cc-by-nc-sa-4.0", "cc by nc sa 4 0"),
    Template("cc-by-nc-nd-4.0", "cc by nc nd 4 0"),
    Template("cc0-1.0", "cc0 1 0 [universal]"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject "
        "to the following conditions the above copyright notice and this permission notice [including the next paragraph] shall be included "
        "in all copies or substantial portions of the software",
    ),
    Template(
        "isc",
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted provided that "
        "the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "bsd-2-clause",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions "
        "are met [1] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
        "[2] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in "
        "the documentation and or other materials provided with the distribution",
    ),
    Template(
        "bsd-3-clause",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the "
        "documentation and or other materials provided with the distribution [3] neither the name of {20} nor the names of {4} contributors may "
        "be used to endorse or promote products derived from this software without specific prior written permission",
    ),
    Template("all-rights-reserved", "copyright {15} all rights reserved"),
)
