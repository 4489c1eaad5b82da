"""SPDX-style templates for the names, standard notices and grants of common public licenses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A pattern that assigns ``label`` to matching texts. ``kind`` is the strength of evidence."""

    label: str
    kind: str
    markup: str


MENTION = "mention"
STATEMENT = "statement"
GRANT = "grant"

_VERSION = "<<beginOptional>>version<<endOptional>>"
_STATEMENT_PREFIX = """
    <<beginOptional>>
    <<beginOptional>>This <<var;match="work|file|program|project|software">> is<<endOptional>>
    <<var;match="licensed|released|distributed">> under <<beginOptional>>the<<endOptional>>
    <<endOptional>>
"""
_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the
    GNU {name} Public License as published by the Free Software Foundation,
    <<beginOptional>>either<<endOptional>> version {version}
    <<beginOptional>>of the License<<endOptional>>
    <<beginOptional>>, or (at your option) any later version.<<endOptional>>
"""
_BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    <<var;name="bullet";match=".{0,1}">> Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer.
    <<var;name="bullet";match=".{0,1}">> Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
    <<var;name="bullet";match=".{0,1}">> Neither the name of <<var;name="holder";match=".{1,16}">>
    nor the names of <<var;match="its|their|the">> contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of
    <<var;name="work";match=".{1,16}">>, to deal in the <<var;match="Software|Materials">> without
    restriction, including <<beginOptional>>without limitation<<endOptional>> the rights to use,
    copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    <<var;match="Software|Materials">>, and to permit persons to whom the
    <<var;match="Software is|Materials are">> furnished to do so, subject to the following
    conditions: The above copyright notice and this permission notice
    <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies
    or substantial portions of the <<var;match="Software|Materials">>.
"""
_ISC_GRANT = """
    Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software
    for any purpose with or without fee is hereby granted, provided that the above copyright notice
    and this permission notice appear in all copies.
"""
_APACHE_NOTICE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use
    <<var;name="work";match=".{1,6}">> except in compliance with the License.
    <<beginOptional>>You may obtain a copy of the License at<<endOptional>>
"""
_MPL_NOTICE = """
    This Source Code Form is subject to the terms of the Mozilla Public License,
    <<var;match="v.|version">> 2.0.
"""
_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)


def _creative_commons(label: str, name_pattern: str) -> Template:
    version = '<<beginOptional>><<var;match="2.0|2.5|3.0|4.0">><<endOptional>>'
    return Template(
        label,
        STATEMENT,
        f'{_STATEMENT_PREFIX} <<var;match="{name_pattern}">> {version}',
    )


def _gpl_statement(version: int) -> Template:
    markup = f'GNU General Public License <<var;match="version {version}|v{version}">>'
    return Template(f"gpl-{version}.0", STATEMENT, f"{_STATEMENT_PREFIX} {markup}")


TEMPLATES = (
    Template("gpl", MENTION, "GNU General Public License"),
    Template("apache", MENTION, "Apache License"),
    Template("cc-by", MENTION, "CC BY"),
    Template("mit", MENTION, "MIT License"),
    _gpl_statement(2),
    _gpl_statement(3),
    Template(
        "apache-2.0", STATEMENT, f"{_STATEMENT_PREFIX} Apache License, {_VERSION} 2.0"
    ),
    Template(
        "mit", STATEMENT, '<<var;match="licensed|released">> under the MIT License'
    ),
    _creative_commons(
        "cc-by-nc", "CC BY-NC|Creative Commons Attribution-NonCommercial"
    ),
    _creative_commons(
        "cc-by-nd", "CC BY-ND|Creative Commons Attribution-NoDerivatives"
    ),
    _creative_commons("cc-by-sa", "CC BY-SA|Creative Commons Attribution-ShareAlike"),
    Template(
        "cc0-1.0",
        STATEMENT,
        f"{_STATEMENT_PREFIX} CC0 1.0 <<beginOptional>>Universal<<endOptional>>",
    ),
    Template("all-rights-reserved", STATEMENT, "All rights reserved."),
    Template("gpl-2.0", GRANT, _GNU_NOTICE.format(name="General", version=2)),
    Template("gpl-3.0", GRANT, _GNU_NOTICE.format(name="General", version=3)),
    Template("lgpl-2.1", GRANT, _GNU_NOTICE.format(name="Lesser General", version=2.1)),
    Template("lgpl-3.0", GRANT, _GNU_NOTICE.format(name="Lesser General", version=3)),
    Template("agpl-3.0", GRANT, _GNU_NOTICE.format(name="Affero General", version=3)),
    Template("apache-2.0", GRANT, _APACHE_NOTICE),
    Template("bsd", GRANT, _BSD_GRANT),
    Template("bsd-3-clause", GRANT, _BSD_GRANT + _BSD_THIRD_CLAUSE),
    Template("isc", GRANT, _ISC_GRANT),
    Template("mit", GRANT, _MIT_GRANT),
    Template("mpl-2.0", GRANT, _MPL_NOTICE),
    Template("unlicense", GRANT, _UNLICENSE_GRANT),
)
