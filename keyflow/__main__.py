from keyflow.cli import main

main()
