from churnmill.cli.main import main

main()
