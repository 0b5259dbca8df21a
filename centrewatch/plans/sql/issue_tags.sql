SELECT id, tags, issues FROM {{_issues}}
