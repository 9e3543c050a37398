SELECT * FROM {{commands/replayed_commands}}
